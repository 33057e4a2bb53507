-- Every imbalance record as JSON text with sorted keys; 12.0 is spelled 12.
SELECT
    id, ingested_at, record_no,
    regexp_replace(json_normalize(record)::VARCHAR, '([0-9])[.]0([],}])', '\1\2', 'g') AS record
FROM snapshot_records
WHERE source_name = 'elexon' AND endpoint = 'imbalance'
