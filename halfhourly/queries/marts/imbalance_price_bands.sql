-- Imbalance prices by bands of demand and renewable share.
SELECT
    floor(national_demand / 5000)::BIGINT * 5000 AS demand_band,
    floor(renewable_perc / 10)::BIGINT * 10 AS renewable_band,
    count(*) AS n,
    avg(system_buy_price) AS avg_price,
    median(system_buy_price::DOUBLE) AS median_price,
    count(*) FILTER (system_buy_price < 0) AS n_negative,
    avg(system_buy_price - market_price) AS avg_premium
FROM half_hour_fact
WHERE system_buy_price IS NOT NULL AND national_demand IS NOT NULL AND renewable_perc IS NOT NULL
GROUP BY ALL
