-- The reach of each publication of the demand forecast.
SELECT
    publish_time,
    count(DISTINCT start_time) AS n_periods,
    min(forecast_lead_seconds) AS shortest_lead_seconds,
    max(forecast_lead_seconds) AS longest_lead_seconds
FROM stg_elexon_demand_forecast
WHERE forecast_lead_seconds IS NOT NULL
GROUP BY publish_time
