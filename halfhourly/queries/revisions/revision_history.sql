-- Each change of a provider's price and volume, by receipt.
WITH versions AS (
    SELECT * FROM stg_elexon_market_index
    WHERE start_time IS NOT NULL AND data_provider IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY start_time, data_provider, ingested_at
        ORDER BY price DESC NULLS LAST, volume DESC NULLS LAST
    )
),
changes AS (
    SELECT * FROM versions
    WINDOW in_order AS (PARTITION BY start_time, data_provider ORDER BY ingested_at)
    QUALIFY row_number() OVER in_order = 1
        OR price IS DISTINCT FROM lag(price) OVER in_order
        OR volume IS DISTINCT FROM lag(volume) OVER in_order
)
SELECT
    start_time, data_provider,
    (row_number() OVER in_order)::INTEGER AS revision,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_order AS valid_to,
    price, volume
FROM changes
WINDOW in_order AS (PARTITION BY start_time, data_provider ORDER BY ingested_at)
