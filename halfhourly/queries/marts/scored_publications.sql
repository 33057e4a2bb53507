-- Every demand forecast publication beside the demand that was measured.
SELECT
    start_time, forecasts.publish_time,
    floor((epoch_us(start_time) - epoch_us(forecasts.publish_time)) / 3.6e9)::INTEGER AS lead_hours,
    national_demand_forecast AS forecast,
    national_demand AS actual
FROM latest_demand_forecast AS forecasts JOIN latest_demand_outturn USING (start_time)
WHERE forecast IS NOT NULL AND actual IS NOT NULL
