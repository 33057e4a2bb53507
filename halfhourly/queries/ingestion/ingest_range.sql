-- The requests of ranges asked for by hand.
SELECT run_id, seq, endpoint, url, outcome, payload
FROM request_outcomes
WHERE job = 'elexon_range'
