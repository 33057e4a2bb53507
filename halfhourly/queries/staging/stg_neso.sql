-- The portal's demand and flows, on the UTC clock.
SELECT
    ingested_at,
    london_midnight(local_date) + to_minutes((local_period::BIGINT - 1) * 30) AS start_time,
    start_time + INTERVAL 30 MINUTE AS end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period,
    * EXCLUDE (id, ingested_at, local_date, local_period, rejected)
FROM portal_rows
WHERE NOT rejected
