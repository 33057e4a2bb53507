-- Usual intensity and price by month and time of day.
SELECT
    date_trunc('month', settlement_date)::DATE AS month_start,
    settlement_period,
    count(*) AS n_days,
    avg(periods.intensity) AS avg_intensity,
    avg(market_price) AS avg_market_price,
    count(*) FILTER (settlement_period = greenest_period) AS days_greenest,
    count(*) FILTER (settlement_period = cheapest_period) AS days_cheapest
FROM priced_half_hours AS periods JOIN greenest_vs_cheapest USING (settlement_date)
GROUP BY ALL
