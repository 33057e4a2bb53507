-- Each national fuel share as last fetched.
SELECT
    start_time, fuel, ingested_at, fuel_perc
FROM stg_ci_national_generation
WHERE start_time IS NOT NULL AND fuel IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY start_time, fuel
    ORDER BY
        ingested_at DESC NULLS LAST,
        fuel_perc DESC NULLS LAST
)
