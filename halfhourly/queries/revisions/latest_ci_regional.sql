-- Each region's intensity as last fetched.
SELECT
    start_time, region_id, ingested_at, region_name, region_shortname, intensity_index,
    intensity_forecast
FROM stg_ci_regional
WHERE start_time IS NOT NULL AND region_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY start_time, region_id
    ORDER BY
        ingested_at DESC NULLS LAST,
        region_name DESC NULLS LAST,
        region_shortname DESC NULLS LAST,
        intensity_index DESC NULLS LAST,
        intensity_forecast DESC NULLS LAST
)
