-- The volume-weighted wholesale price.
SELECT start_time, turnover::DOUBLE / nullif(total_volume, 0)::DOUBLE AS market_price, total_volume
FROM (
    SELECT
        start_time,
        sum(price::DECIMAL(19, 6) * volume) AS turnover,
        coalesce(sum(volume) FILTER (price IS NOT NULL), 0)::DECIMAL(18, 6) AS total_volume
    FROM latest_market_index
    GROUP BY start_time
)
