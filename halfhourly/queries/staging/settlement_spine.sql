-- Every UTC half hour of 2024 to 2027.
SELECT
    timezone('UTC', range) AS start_time,
    start_time + INTERVAL 30 MINUTE AS end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2028-01-01', INTERVAL 30 MINUTE)
