-- The three raw tables as one.
SELECT 'carbon_intensity' AS source_name, id, endpoint, ingested_at, payload
FROM carbon_intensity_raw
UNION ALL
SELECT 'elexon', id, endpoint, ingested_at, payload FROM elexon_raw
UNION ALL
SELECT 'neso', id, 'demand', ingested_at, payload FROM neso_raw
