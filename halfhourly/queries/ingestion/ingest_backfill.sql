-- The requests of all backfills.
SELECT run_id, seq, endpoint, url, outcome, payload
FROM request_outcomes
WHERE job IN ('carbon_backfill', 'elexon_backfill', 'demand_backfill', 'neso_backfill')
