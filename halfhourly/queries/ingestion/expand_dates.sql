-- The dates asked for one by one, numbered within each run.
SELECT
    run_id,
    'imbalance' AS endpoint,
    row_number() OVER (PARTITION BY run_id ORDER BY day)::INTEGER AS day_no,
    day
FROM imbalance_dates
