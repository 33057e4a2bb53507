-- Each feed's distinct payloads. When all copies arrive together, the earliest is passed on.
SELECT
    source_name, endpoint,
    sha256(payload) AS payload_sha256,
    strlen(payload) AS payload_bytes,
    id, ingested_at
FROM raw_snapshots
QUALIFY 1 = row_number() OVER (PARTITION BY source_name, endpoint, payload ORDER BY ingested_at, id)
