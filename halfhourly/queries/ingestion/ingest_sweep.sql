-- The requests of the revision sweeps.
SELECT run_id, seq, endpoint, url, outcome, payload
FROM request_outcomes
WHERE job IN ('carbon_sweep', 'elexon_sweep_interim', 'elexon_sweep_initial')
