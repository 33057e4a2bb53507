-- Demand forecasts, with the rows that have an unreadable value marked as rejected.
WITH texts AS (
    SELECT
        id, ingested_at,
        record ->> '$.startTime' AS start_time_text,
        record ->> '$.publishTime' AS publish_time_text,
        record ->> '$.boundary' AS boundary_text,
        record ->> '$.demand' AS national_demand_forecast_text
    FROM snapshot_records
    WHERE source_name = 'elexon' AND endpoint = 'demand-forecast'
)
SELECT
    id, ingested_at,
    read_instant(start_time_text) AS start_time,
    read_instant(publish_time_text) AS publish_time,
    boundary_text AS boundary,
    read_number(national_demand_forecast_text) AS national_demand_forecast,
    (start_time IS NULL AND start_time_text IS NOT NULL)
        OR (publish_time IS NULL AND publish_time_text IS NOT NULL)
        OR (national_demand_forecast IS NULL AND national_demand_forecast_text IS NOT NULL)
        AS rejected
FROM texts
