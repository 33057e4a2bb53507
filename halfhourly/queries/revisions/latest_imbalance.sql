-- The newest imbalance publication per half hour.
SELECT
    start_time, created_datetime, ingested_at, system_buy_price, system_sell_price,
    net_imbalance_volume
FROM stg_elexon_imbalance
WHERE start_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY start_time
    ORDER BY
        created_datetime DESC NULLS LAST,
        ingested_at DESC NULLS LAST,
        system_buy_price DESC NULLS LAST,
        system_sell_price DESC NULLS LAST,
        net_imbalance_volume DESC NULLS LAST
)
