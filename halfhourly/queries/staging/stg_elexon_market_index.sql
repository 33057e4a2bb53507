-- Wholesale prices per provider, on the UTC clock.
SELECT
    ingested_at,
    start_time,
    start_time + INTERVAL 30 MINUTE AS end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period,
    data_provider,
    price,
    volume
FROM market_index_rows
WHERE NOT rejected
