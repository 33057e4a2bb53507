-- Regional carbon intensity, with the rows that have an unreadable value marked as rejected.
WITH regions AS (
    SELECT
        id, ingested_at,
        json_object('from', record -> '$.from', 'to', record -> '$.to') AS period,
        unnest(json_extract(record, '$.regions[*]')) AS region
    FROM snapshot_records
    WHERE source_name = 'carbon_intensity' AND endpoint = 'regional'
),
texts AS (
    SELECT
        id, ingested_at,
        period ->> '$.from' AS start_time_text,
        period ->> '$.to' AS end_time_text,
        region ->> '$.regionid' AS region_id_text,
        region ->> '$.dnoregion' AS region_name_text,
        region ->> '$.shortname' AS region_shortname_text,
        region ->> '$.intensity.index' AS intensity_index_text,
        region ->> '$.intensity.forecast' AS intensity_forecast_text
    FROM regions
)
SELECT
    id, ingested_at,
    read_instant(start_time_text) AS start_time,
    read_instant(end_time_text) AS end_time,
    read_integer(region_id_text) AS region_id,
    region_name_text AS region_name,
    region_shortname_text AS region_shortname,
    intensity_index_text AS intensity_index,
    read_integer(intensity_forecast_text) AS intensity_forecast,
    (start_time IS NULL AND start_time_text IS NOT NULL)
        OR (end_time IS NULL AND end_time_text IS NOT NULL)
        OR (region_id IS NULL AND region_id_text IS NOT NULL)
        OR (intensity_forecast IS NULL AND intensity_forecast_text IS NOT NULL)
        AS rejected
FROM texts
