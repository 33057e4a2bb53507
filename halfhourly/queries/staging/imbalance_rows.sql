-- Imbalance prices and volume, with the rows that have an unreadable value marked as rejected.
WITH texts AS (
    SELECT
        id, ingested_at,
        record ->> '$.startTime' AS start_time_text,
        record ->> '$.createdDateTime' AS created_datetime_text,
        record ->> '$.systemBuyPrice' AS system_buy_price_text,
        record ->> '$.systemSellPrice' AS system_sell_price_text,
        record ->> '$.netImbalanceVolume' AS net_imbalance_volume_text
    FROM snapshot_records
    WHERE source_name = 'elexon' AND endpoint = 'imbalance'
)
SELECT
    id, ingested_at,
    read_instant(start_time_text) AS start_time,
    read_instant(created_datetime_text) AS created_datetime,
    read_number(system_buy_price_text) AS system_buy_price,
    read_number(system_sell_price_text) AS system_sell_price,
    read_number(net_imbalance_volume_text) AS net_imbalance_volume,
    (start_time IS NULL AND start_time_text IS NOT NULL)
        OR (created_datetime IS NULL AND created_datetime_text IS NOT NULL)
        OR (system_buy_price IS NULL AND system_buy_price_text IS NOT NULL)
        OR (system_sell_price IS NULL AND system_sell_price_text IS NOT NULL)
        OR (net_imbalance_volume IS NULL AND net_imbalance_volume_text IS NOT NULL)
        AS rejected
FROM texts
