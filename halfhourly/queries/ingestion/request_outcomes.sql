-- Each request with its outcome, given that a run stops at its first failure.
SELECT
    run_id, seq, job, started_at, source_name, asked.endpoint, asked.url, result, attempts,
    CASE
        WHEN bool_or(result != 'ok') OVER earlier THEN 'skipped'
        WHEN result != 'ok' THEN 'failed'
        ELSE 'landed'
    END AS outcome,
    IF(outcome = 'landed', payload, NULL) AS payload
FROM fetch_snapshots
JOIN build_requests AS asked USING (run_id, seq)
JOIN ingest_runs USING (run_id)
WINDOW earlier AS (
    PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
