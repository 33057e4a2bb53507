-- National carbon intensity, with the rows that have an unreadable value marked as rejected.
WITH texts AS (
    SELECT
        id, ingested_at,
        record ->> '$.from' AS start_time_text,
        record ->> '$.to' AS end_time_text,
        record ->> '$.intensity.index' AS intensity_index_text,
        record ->> '$.intensity.forecast' AS intensity_forecast_text,
        record ->> '$.intensity.actual' AS intensity_actual_text
    FROM snapshot_records
    WHERE source_name = 'carbon_intensity' AND endpoint = 'national'
)
SELECT
    id, ingested_at,
    read_instant(start_time_text) AS start_time,
    read_instant(end_time_text) AS end_time,
    intensity_index_text AS intensity_index,
    read_integer(intensity_forecast_text) AS intensity_forecast,
    read_integer(intensity_actual_text) AS intensity_actual,
    (start_time IS NULL AND start_time_text IS NOT NULL)
        OR (end_time IS NULL AND end_time_text IS NOT NULL)
        OR (intensity_forecast IS NULL AND intensity_forecast_text IS NOT NULL)
        OR (intensity_actual IS NULL AND intensity_actual_text IS NOT NULL)
        AS rejected
FROM texts
