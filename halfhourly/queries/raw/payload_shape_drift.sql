-- The top-level record keys of each feed, by the shape that they came in.
WITH listed AS MATERIALIZED (
    SELECT
        source_name, endpoint, id, ingested_at,
        lower(json_type(records)) AS container,
        IF(container = 'object', json_keys(records), flatten(json_keys(records, '$[*]'))) AS keys
    FROM parsed_snapshots
    WHERE json_type(records) IN ('ARRAY', 'OBJECT')
)
SELECT
    source_name, endpoint, container, record_key,
    count(*) AS n_records,
    count(DISTINCT id) AS n_snapshots,
    min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen
FROM (SELECT * EXCLUDE (keys), unnest(keys) AS record_key FROM listed)
GROUP BY ALL
