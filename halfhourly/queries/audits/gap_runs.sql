-- Runs of missing half hours, found by listing each one between a series' first and last.
WITH present AS (
    SELECT series, start_time
    FROM half_hour_fact UNPIVOT (amount FOR series IN (
        intensity_forecast, intensity_actual, renewable_perc, market_price,
        system_buy_price, national_demand, net_import
    ))
    UNION ALL
    SELECT 'region_' || region_id, start_time
    FROM latest_ci_regional JOIN settlement_spine USING (start_time)
    WHERE intensity_forecast IS NOT NULL
),
expected AS (
    SELECT series, start_time, end_time
    FROM (SELECT series, min(start_time) AS low, max(start_time) AS high FROM present GROUP BY ALL)
    JOIN settlement_spine ON start_time BETWEEN low AND high
),
missing AS (
    SELECT *,
        epoch(start_time) / 1800 - row_number() OVER (PARTITION BY series ORDER BY start_time)
            AS run
    FROM expected ANTI JOIN present USING (series, start_time)
)
SELECT series, min(start_time) AS gap_start, max(end_time) AS gap_end, count(*) AS n_periods
FROM missing
GROUP BY series, run
