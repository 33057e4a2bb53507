-- The requests of the scheduled refreshes.
SELECT run_id, seq, endpoint, url, outcome, payload
FROM request_outcomes
WHERE job IN ('carbon_latest', 'elexon_latest', 'neso_latest')
