-- Each change of a half hour's imbalance values, by publication.
WITH versions AS (
    SELECT * FROM stg_elexon_imbalance
    WHERE start_time IS NOT NULL AND created_datetime IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY start_time, created_datetime
        ORDER BY
            ingested_at DESC NULLS LAST,
            system_buy_price DESC NULLS LAST,
            system_sell_price DESC NULLS LAST,
            net_imbalance_volume DESC NULLS LAST
    )
),
changes AS (
    SELECT * FROM versions
    WINDOW in_order AS (PARTITION BY start_time ORDER BY created_datetime)
    QUALIFY row_number() OVER in_order = 1
        OR system_buy_price IS DISTINCT FROM lag(system_buy_price) OVER in_order
        OR system_sell_price IS DISTINCT FROM lag(system_sell_price) OVER in_order
        OR net_imbalance_volume IS DISTINCT FROM lag(net_imbalance_volume) OVER in_order
)
SELECT
    start_time,
    (row_number() OVER in_order)::INTEGER AS revision,
    created_datetime AS valid_from,
    lead(created_datetime) OVER in_order AS valid_to,
    system_buy_price, system_sell_price, net_imbalance_volume
FROM changes
WINDOW in_order AS (PARTITION BY start_time ORDER BY created_datetime)
