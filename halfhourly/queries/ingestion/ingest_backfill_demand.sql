-- The requests of the demand backfills.
SELECT run_id, seq, endpoint, url, outcome, payload
FROM request_outcomes
WHERE job = 'demand_backfill'
