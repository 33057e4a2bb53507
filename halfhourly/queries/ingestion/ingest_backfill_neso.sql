-- The requests of the portal's backfills.
SELECT run_id, seq, endpoint, url, outcome, payload
FROM request_outcomes
WHERE job = 'neso_backfill'
