-- Each model's ten most fetched half hours.
SELECT
    model,
    row_number() OVER (PARTITION BY model ORDER BY n_fetches DESC, start_time)::INTEGER AS place,
    * EXCLUDE (model)
FROM (
    SELECT
        model, start_time,
        count(DISTINCT ingested_at) AS n_fetches,
        min(ingested_at) AS first_seen,
        max(ingested_at) AS last_seen
    FROM staged_rows
    WHERE start_time IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
