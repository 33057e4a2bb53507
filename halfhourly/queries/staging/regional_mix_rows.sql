-- The regional fuel mix, with the rows that have an unreadable value marked as rejected.
WITH regions AS (
    SELECT
        id, ingested_at,
        json_object('from', record -> '$.from', 'to', record -> '$.to') AS period,
        unnest(json_extract(record, '$.regions[*]')) AS region
    FROM snapshot_records
    WHERE source_name = 'carbon_intensity' AND endpoint = 'regional'
),
fuels AS (
    SELECT *, unnest(json_extract(region, '$.generationmix[*]')) AS mix
    FROM regions
),
texts AS (
    SELECT
        id, ingested_at,
        period ->> '$.from' AS start_time_text,
        period ->> '$.to' AS end_time_text,
        region ->> '$.regionid' AS region_id_text,
        mix ->> '$.fuel' AS fuel_text,
        mix ->> '$.perc' AS fuel_perc_text
    FROM fuels
)
SELECT
    id, ingested_at,
    read_instant(start_time_text) AS start_time,
    read_instant(end_time_text) AS end_time,
    read_integer(region_id_text) AS region_id,
    fuel_text AS fuel,
    read_number(fuel_perc_text) AS fuel_perc,
    (start_time IS NULL AND start_time_text IS NOT NULL)
        OR (end_time IS NULL AND end_time_text IS NOT NULL)
        OR (region_id IS NULL AND region_id_text IS NOT NULL)
        OR (fuel_perc IS NULL AND fuel_perc_text IS NOT NULL)
        AS rejected
FROM texts
