-- The two shapes of fuel mix responses, counted by date of receipt.
SELECT
    utc_date(ingested_at) AS ingest_date,
    count(*) AS n_snapshots,
    count(*) FILTER (json_type(records) = 'OBJECT') AS n_lone_records,
    count(*) FILTER (json_type(records) = 'ARRAY') AS n_arrays,
    coalesce(sum(json_array_length(records)), 0)::BIGINT AS n_array_records
FROM parsed_snapshots
WHERE source_name = 'carbon_intensity' AND endpoint = 'generation'
GROUP BY ALL
