-- The portal's London dates and periods on the UTC clock.
SELECT DISTINCT
    london_midnight(local_date) + to_minutes((local_period::BIGINT - 1) * 30) AS start_time,
    start_time + INTERVAL 30 MINUTE AS end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period,
    local_date,
    local_period
FROM portal_rows
WHERE local_date IS NOT NULL AND local_period IS NOT NULL
