-- One row per record of every snapshot.
SELECT
    source_name, id, endpoint, ingested_at,
    unnest(elements) AS record,
    generate_subscripts(elements, 1)::INTEGER AS record_no
FROM (
    SELECT *, CASE
        WHEN json_type(records) = 'ARRAY' THEN json_extract(records, '$[*]')
        WHEN json_type(records) = 'OBJECT' AND endpoint = 'generation' THEN [records]
    END AS elements
    FROM parsed_snapshots
)
