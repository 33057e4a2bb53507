-- Each day's greenest and cheapest half hour.
SELECT
    settlement_date,
    count(*) AS n_periods,
    first(settlement_period ORDER BY intensity, settlement_period) AS greenest_period,
    min(intensity) AS intensity,
    first(settlement_period ORDER BY round(market_price, 6), settlement_period) AS cheapest_period,
    first(market_price ORDER BY round(market_price, 6), settlement_period) AS price,
    greenest_period = cheapest_period AS is_same
FROM priced_half_hours
GROUP BY settlement_date
