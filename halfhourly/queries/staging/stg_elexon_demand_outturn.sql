-- Measured demand, on the UTC clock.
SELECT
    ingested_at,
    start_time,
    publish_time,
    start_time + INTERVAL 30 MINUTE AS end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period,
    national_demand,
    transmission_system_demand
FROM demand_outturn_rows
WHERE NOT rejected
