-- Whether each London date's imbalance prices were fetched again late in the sweep window.
WITH dates AS (
    SELECT
        london_date(start_time) AS local_date,
        count(DISTINCT start_time) AS n_periods,
        count(DISTINCT start_time) FILTER (london_date(ingested_at) - london_date(start_time) >= 29)
            AS n_swept,
        max(ingested_at) AS last_fetched_at
    FROM stg_elexon_imbalance
    WHERE system_buy_price IS NOT NULL AND epoch_us(start_time) % 1800000000 = 0
    GROUP BY local_date
)
SELECT *, CASE
    WHEN n_swept = n_periods THEN 'swept'
    WHEN (SELECT max(london_date(ingested_at)) FROM elexon_raw) - local_date <= 35 THEN 'open'
    ELSE 'missed'
END AS status
FROM dates
