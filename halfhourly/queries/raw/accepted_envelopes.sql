-- The envelopes that may enter the snapshot log.
SELECT
    source_name,
    IF(source_name = 'neso', 'demand', endpoint) AS endpoint,
    read_instant(ingested_utc) AS ingested_at,
    payload
FROM fetch_envelopes
WHERE read_instant(ingested_utc) IS NOT NULL
    AND json_valid(payload)
    AND source_name IN ('carbon_intensity', 'elexon', 'neso')
    AND (source_name = 'neso' OR fetch_envelopes.endpoint IS NOT NULL)
