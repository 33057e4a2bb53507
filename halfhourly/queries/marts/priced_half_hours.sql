-- The half hours with both an intensity and a wholesale price.
SELECT
    settlement_date, settlement_period, market_price,
    coalesce(intensity_actual, intensity_forecast) AS intensity
FROM settlement_spine
JOIN latest_ci_national USING (start_time)
JOIN weighted_market_price USING (start_time)
WHERE intensity IS NOT NULL AND market_price IS NOT NULL
