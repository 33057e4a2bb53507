-- Demand forecasts, on the UTC clock.
SELECT
    ingested_at,
    start_time,
    publish_time,
    floor((epoch_us(start_time) - epoch_us(publish_time)) / 1e6)::BIGINT AS forecast_lead_seconds,
    start_time + INTERVAL 30 MINUTE AS end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period,
    boundary,
    national_demand_forecast
FROM demand_forecast_rows
WHERE NOT rejected
