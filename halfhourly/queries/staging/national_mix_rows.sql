-- The national fuel mix, with the rows that have an unreadable value marked as rejected.
WITH fuels AS (
    SELECT *, unnest(json_extract(record, '$.generationmix[*]')) AS mix
    FROM snapshot_records
    WHERE source_name = 'carbon_intensity' AND endpoint = 'generation'
),
texts AS (
    SELECT
        id, ingested_at,
        record ->> '$.from' AS start_time_text,
        record ->> '$.to' AS end_time_text,
        mix ->> '$.fuel' AS fuel_text,
        mix ->> '$.perc' AS fuel_perc_text
    FROM fuels
)
SELECT
    id, ingested_at,
    read_instant(start_time_text) AS start_time,
    read_instant(end_time_text) AS end_time,
    fuel_text AS fuel,
    read_number(fuel_perc_text) AS fuel_perc,
    (start_time IS NULL AND start_time_text IS NOT NULL)
        OR (end_time IS NULL AND end_time_text IS NOT NULL)
        OR (fuel_perc IS NULL AND fuel_perc_text IS NOT NULL)
        AS rejected
FROM texts
