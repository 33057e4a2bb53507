-- Regions and fuel shares per fetch of a half hour.
SELECT
    ingested_at, start_time,
    count(DISTINCT region_id) AS n_regions,
    count(*) AS n_fuel_shares,
    min(n_fuels) AS fewest_fuels
FROM (
    SELECT *, count(*) OVER (PARTITION BY ingested_at, start_time, region_id) AS n_fuels
    FROM stg_ci_regional_generation
)
GROUP BY ALL
