-- Each forecast publication as last fetched.
SELECT
    start_time, publish_time, ingested_at, boundary, national_demand_forecast
FROM stg_elexon_demand_forecast
WHERE start_time IS NOT NULL AND publish_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY start_time, publish_time
    ORDER BY
        ingested_at DESC NULLS LAST,
        boundary DESC NULLS LAST,
        national_demand_forecast DESC NULLS LAST
)
