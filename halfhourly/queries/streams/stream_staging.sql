-- The staging models summarised by date.
SELECT
    model, settlement_date,
    count(*) AS n_rows,
    count(DISTINCT start_time) AS n_periods,
    count(DISTINCT ingested_at) AS n_fetches,
    max(ingested_at) AS last_ingested_at
FROM staged_rows
GROUP BY ALL
