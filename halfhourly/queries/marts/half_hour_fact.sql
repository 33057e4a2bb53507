-- All sources side by side for every half hour of the calendar.
SELECT
    start_time, settlement_date, settlement_period,
    intensity_forecast, intensity_actual, renewable_perc, market_price,
    system_buy_price, system_sell_price, net_imbalance_volume,
    outturn.national_demand, outturn.transmission_system_demand,
    embedded_wind_generation, embedded_solar_generation, net_import
FROM settlement_spine
LEFT JOIN latest_ci_national USING (start_time)
LEFT JOIN renewables_share USING (start_time)
LEFT JOIN weighted_market_price USING (start_time)
LEFT JOIN latest_imbalance USING (start_time)
LEFT JOIN latest_demand_outturn AS outturn USING (start_time)
LEFT JOIN settled_demand USING (start_time)
LEFT JOIN (
    SELECT start_time, coalesce(sum(flow), 0)::DECIMAL(18, 6) AS net_import
    FROM settled_flows
    GROUP BY start_time
) USING (start_time)
