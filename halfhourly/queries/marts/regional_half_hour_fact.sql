-- Each region against the nation and the other regions.
WITH shares AS (
    SELECT
        start_time, region_id,
        coalesce(sum(fuel_perc) FILTER (fuel IN ('wind', 'solar', 'hydro')), 0)::DECIMAL(18, 6)
            AS renewable_perc
    FROM latest_regional_generation
    GROUP BY ALL
)
SELECT
    start_time, region_id, own.intensity_forecast, renewable_perc,
    nation.intensity_forecast AS national_forecast,
    CASE WHEN own.intensity_forecast IS NOT NULL THEN (
        SELECT 1 + count(*)::INTEGER
        FROM latest_ci_regional AS other
        WHERE other.start_time = own.start_time
            AND other.intensity_forecast < own.intensity_forecast
    ) END AS green_rank
FROM latest_ci_regional AS own
LEFT JOIN shares USING (start_time, region_id)
LEFT JOIN latest_ci_national AS nation USING (start_time)
