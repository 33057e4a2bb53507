-- All imbalance snapshots.
SELECT id, ingested_at, utc_date(ingested_at) AS ingest_date, payload
FROM elexon_raw
WHERE endpoint = 'imbalance'
