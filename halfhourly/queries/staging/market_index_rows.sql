-- Wholesale prices per provider, with the rows that have an unreadable value marked as rejected.
WITH texts AS (
    SELECT
        id, ingested_at,
        record ->> '$.startTime' AS start_time_text,
        record ->> '$.dataProvider' AS data_provider_text,
        record ->> '$.price' AS price_text,
        record ->> '$.volume' AS volume_text
    FROM snapshot_records
    WHERE source_name = 'elexon' AND endpoint = 'market-index'
)
SELECT
    id, ingested_at,
    read_instant(start_time_text) AS start_time,
    data_provider_text AS data_provider,
    read_number(price_text) AS price,
    read_number(volume_text) AS volume,
    (start_time IS NULL AND start_time_text IS NOT NULL)
        OR (price IS NULL AND price_text IS NOT NULL)
        OR (volume IS NULL AND volume_text IS NOT NULL)
        AS rejected
FROM texts
