-- Every accepted envelope, once.
SELECT source_name, endpoint, ingested_at, utc_date(ingested_at) AS ingest_date, payload
FROM accepted_envelopes
