-- The newest publication of measured demand per half hour.
SELECT
    start_time, publish_time, ingested_at, national_demand, transmission_system_demand
FROM stg_elexon_demand_outturn
WHERE start_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY start_time
    ORDER BY
        publish_time DESC NULLS LAST,
        ingested_at DESC NULLS LAST,
        national_demand DESC NULLS LAST,
        transmission_system_demand DESC NULLS LAST
)
