-- The inventory of the raw tables together with the accepted envelopes.
SELECT
    source_name, endpoint, utc_date(ingested_at) AS ingest_date,
    count(*) AS n_snapshots,
    count(*) FILTER (appended) AS n_appended,
    sum(strlen(payload))::BIGINT AS payload_bytes
FROM (
    SELECT *, false AS appended FROM raw_snapshots
    UNION ALL BY NAME
    SELECT *, true AS appended FROM accepted_envelopes
)
GROUP BY ALL
