-- Each day's greenest and cheapest start of six half hours on end.
WITH windows AS (
    SELECT
        settlement_date, settlement_period,
        avg(intensity) OVER ahead AS mean_intensity,
        avg(market_price) OVER ahead AS mean_price
    FROM priced_half_hours
    WINDOW ahead AS (
        ORDER BY (settlement_date - DATE '1970-01-01') * 48 + settlement_period
        RANGE BETWEEN CURRENT ROW AND 5 FOLLOWING
    )
    QUALIFY count(*) OVER ahead = 6
)
SELECT
    settlement_date,
    count(*) AS n_windows,
    first(settlement_period ORDER BY mean_intensity, settlement_period) AS greenest_period,
    min(mean_intensity) AS intensity,
    first(settlement_period ORDER BY round(mean_price, 6), settlement_period) AS cheapest_period,
    first(mean_price ORDER BY mean_intensity, settlement_period) AS greenest_price,
    first(mean_price ORDER BY round(mean_price, 6), settlement_period) AS cheapest_price,
    greenest_period = cheapest_period AS is_same
FROM windows
GROUP BY settlement_date
