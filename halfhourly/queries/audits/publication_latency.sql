-- When each half hour's value was first seen.
SELECT
    model, start_time,
    min(ingested_at) AS first_seen,
    floor((epoch_us(first_seen) - epoch_us(start_time)) / 1e6)::BIGINT - 1800 AS latency_seconds
FROM staged_rows
WHERE start_time IS NOT NULL AND CASE model
    WHEN 'stg_ci_national' THEN intensity_actual IS NOT NULL
    WHEN 'stg_ci_national_generation' THEN fuel_perc IS NOT NULL
    WHEN 'stg_ci_regional' THEN intensity_forecast IS NOT NULL
    WHEN 'stg_elexon_imbalance' THEN system_buy_price IS NOT NULL
    WHEN 'stg_elexon_demand_outturn' THEN national_demand IS NOT NULL
    WHEN 'stg_elexon_market_index' THEN volume > 0
    WHEN 'stg_neso' THEN coalesce(forecast_actual_indicator, 'A') = 'A'
END
GROUP BY model, start_time
