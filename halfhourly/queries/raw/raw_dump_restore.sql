-- The fingerprints that a faithful copy of the raw tables has.
SELECT
    source_name, id, ingested_at, endpoint,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_sha256
FROM raw_snapshots
