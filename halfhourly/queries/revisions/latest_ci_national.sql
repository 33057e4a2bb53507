-- National intensity as last fetched.
SELECT
    start_time, ingested_at, intensity_index, intensity_forecast, intensity_actual
FROM stg_ci_national
WHERE start_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY start_time
    ORDER BY
        ingested_at DESC NULLS LAST,
        intensity_index DESC NULLS LAST,
        intensity_forecast DESC NULLS LAST,
        intensity_actual DESC NULLS LAST
)
