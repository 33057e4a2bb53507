-- Each provider's price as last fetched.
SELECT
    start_time, data_provider, ingested_at, price, volume
FROM stg_elexon_market_index
WHERE start_time IS NOT NULL AND data_provider IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY start_time, data_provider
    ORDER BY
        ingested_at DESC NULLS LAST,
        price DESC NULLS LAST,
        volume DESC NULLS LAST
)
