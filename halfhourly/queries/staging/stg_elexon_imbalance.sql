-- Imbalance prices and volume, on the UTC clock.
SELECT
    ingested_at,
    start_time,
    start_time + INTERVAL 30 MINUTE AS end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period,
    created_datetime,
    system_buy_price,
    system_sell_price,
    net_imbalance_volume
FROM imbalance_rows
WHERE NOT rejected
