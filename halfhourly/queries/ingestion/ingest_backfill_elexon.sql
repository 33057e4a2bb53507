-- The requests of the price and demand backfills.
SELECT run_id, seq, endpoint, url, outcome, payload
FROM request_outcomes
WHERE job = 'elexon_backfill'
