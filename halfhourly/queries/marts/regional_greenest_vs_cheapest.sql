-- Each region's greenest half hour of the day, beside the cheapest.
SELECT
    region_id, settlement_date,
    count(*) AS n_periods,
    first(settlement_period ORDER BY intensity_forecast, start_time) AS greenest_period,
    min(intensity_forecast) AS intensity,
    first(settlement_period ORDER BY round(market_price, 6), start_time) AS cheapest_period,
    first(market_price ORDER BY intensity_forecast, start_time) AS greenest_price,
    first(market_price ORDER BY round(market_price, 6), start_time) AS cheapest_price,
    greenest_period = cheapest_period AS is_same
FROM latest_ci_regional
JOIN settlement_spine USING (start_time)
JOIN weighted_market_price USING (start_time)
WHERE intensity_forecast IS NOT NULL AND market_price IS NOT NULL
GROUP BY region_id, settlement_date
