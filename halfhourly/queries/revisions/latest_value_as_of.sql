-- The newest imbalance publications that were known at two earlier moments.
SELECT
    as_of, start_time, created_datetime, ingested_at,
    system_buy_price, system_sell_price, net_imbalance_volume
FROM (
    SELECT *, unnest(['2024-10-30T00:00:00Z', '2025-03-31T00:00:00Z']::TIMESTAMPTZ[]) AS as_of
    FROM stg_elexon_imbalance
)
WHERE start_time IS NOT NULL AND ingested_at <= as_of
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_of, start_time
    ORDER BY
        created_datetime DESC NULLS LAST,
        ingested_at DESC NULLS LAST,
        system_buy_price DESC NULLS LAST,
        system_sell_price DESC NULLS LAST,
        net_imbalance_volume DESC NULLS LAST
)
