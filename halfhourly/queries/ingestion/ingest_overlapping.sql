-- What each launch leaves in the stores, which is the same in whatever order the jobs run.
SELECT
    run_id, audit.job, status,
    count(payload) AS n_snapshots,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM ingest_run_audit AS audit LEFT JOIN request_outcomes USING (run_id)
GROUP BY ALL
