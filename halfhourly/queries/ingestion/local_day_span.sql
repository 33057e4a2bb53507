-- The UTC span of each valid launch between London dates.
SELECT
    run_id, first_day, last_day,
    london_midnight(first_day) AS span_start,
    london_midnight(last_day + 1) AS span_end,
    (epoch(span_end) - epoch(span_start)) / 3600 AS hours
FROM launch_bounds
WHERE is_valid AND (
    job IN ('elexon_backfill', 'demand_backfill')
    OR job = 'elexon_range' AND endpoint IN ('imbalance', 'demand-outturn')
)
