-- A stream that has caught up holds what the batch query returns.
SELECT * FROM greenest_vs_cheapest
