-- The facts summarised by day, month and year.
SELECT
    grain,
    date_trunc(grain, settlement_date)::DATE AS first_date,
    count(*) AS n_periods,
    avg(intensity) AS avg_intensity,
    avg(renewable_perc) AS avg_renewable_perc,
    avg(market_price) AS avg_market_price,
    avg(system_buy_price) AS avg_system_buy_price,
    sum(national_demand)::DOUBLE * 0.5 AS demand_mwh,
    max(national_demand) AS peak_demand
FROM (
    SELECT
        *,
        coalesce(intensity_actual, intensity_forecast) AS intensity,
        unnest(['day', 'month', 'year']) AS grain
    FROM half_hour_fact
)
WHERE coalesce(intensity, renewable_perc, market_price, system_buy_price, national_demand)
    IS NOT NULL
GROUP BY ALL
