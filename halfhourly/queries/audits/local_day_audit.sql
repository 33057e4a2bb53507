-- How many of its periods each of the portal's London days has.
WITH dated AS (
    SELECT
        local_date, local_period,
        london_midnight(local_date) AS day_start,
        london_midnight(local_date + 1) AS day_end,
        ((epoch(day_end) - epoch(day_start)) / 1800)::INTEGER AS expected_periods,
        local_period BETWEEN 1 AND expected_periods AS is_inside
    FROM portal_rows
    WHERE local_date IS NOT NULL AND local_period IS NOT NULL
)
SELECT
    local_date, day_start, day_end, expected_periods,
    count(DISTINCT local_period) FILTER (is_inside) AS n_present,
    count(DISTINCT local_period) FILTER (NOT is_inside) AS n_outside,
    count(*) AS n_records
FROM dated
GROUP BY ALL
