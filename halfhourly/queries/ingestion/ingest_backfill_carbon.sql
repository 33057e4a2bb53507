-- The requests of the carbon backfills.
SELECT run_id, seq, endpoint, url, outcome, payload
FROM request_outcomes
WHERE job = 'carbon_backfill'
