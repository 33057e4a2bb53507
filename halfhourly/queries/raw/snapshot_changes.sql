-- Whether each snapshot's content differs from its feed's previous one. The hash itself is not
-- stated: any that tells contents apart will do.
SELECT
    source_name, id, endpoint, ingested_at,
    content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY source_name, endpoint ORDER BY ingested_at, id) AS changed
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN json_normalize(payload)::VARCHAR ELSE payload END
        AS content
    FROM raw_snapshots
)
