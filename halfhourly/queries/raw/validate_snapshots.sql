-- Each snapshot's status and number of records.
SELECT
    source_name, id, endpoint, ingested_at,
    CASE
        WHEN NOT is_json THEN 'malformed'
        WHEN coalesce(json_type(records), 'NULL') = 'NULL' THEN 'missing_records'
        WHEN json_type(records) = 'OBJECT' AND endpoint = 'generation' THEN 'valid'
        WHEN json_type(records) != 'ARRAY' THEN 'wrong_shape'
        WHEN json_array_length(records) = 0 THEN 'empty'
        ELSE 'valid'
    END AS status,
    CASE
        WHEN json_type(records) = 'ARRAY' THEN json_array_length(records)::INTEGER
        WHEN status = 'valid' THEN 1
    END AS n_records
FROM parsed_snapshots
