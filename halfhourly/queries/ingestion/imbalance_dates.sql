-- The London dates for which each launch asks imbalance prices.
WITH spans AS (
    SELECT run_id, today - days AS first_day, today AS last_day
    FROM launch_bounds JOIN (
        VALUES ('elexon_latest', 1), ('elexon_sweep_interim', 7), ('elexon_sweep_initial', 35)
    ) AS lookback (job, days) USING (job)
    UNION ALL
    SELECT run_id, first_day, last_day
    FROM launch_bounds
    WHERE is_valid AND (job = 'elexon_backfill' OR job = 'elexon_range' AND endpoint = 'imbalance')
)
SELECT run_id, first_day + unnest(generate_series(0, last_day - first_day))::INTEGER AS day
FROM spans
