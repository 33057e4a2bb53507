-- Each backfill after a crash halfway, and after asking for the rest half an hour later.
WITH planned AS (
    SELECT
        *,
        seq <= ceil(count(*) OVER (PARTITION BY run_id) / 2) AS was_reached,
        was_reached AND outcome = 'landed' AS was_kept
    FROM request_outcomes
),
replies AS (
    SELECT
        url, served_from, strlen(body) AS n_bytes,
        [s FOR s IN statuses[1:4] IF s < 500 AND s NOT IN (0, 429)][1] < 400 AND json_valid(body)
            AS succeeds
    FROM source_replies
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY url, served_from)
),
resumed AS (
    SELECT
        run_id, was_kept,
        was_reached AND outcome = 'failed' AS had_failed,
        bool_and(was_kept OR succeeds IS TRUE) OVER (PARTITION BY run_id ORDER BY seq) AS is_stored,
        IF(was_kept, strlen(payload), n_bytes) AS stored_bytes
    FROM (SELECT *, started_at + INTERVAL 30 MINUTE AS due_at FROM planned) AS asked
    ASOF LEFT JOIN replies ON asked.url = replies.url AND due_at >= served_from
)
SELECT
    run_id, job, n_planned,
    IF(NOT bool_and(was_kept) AND NOT bool_or(had_failed), 'interrupted', status) AS first_status,
    count(*) FILTER (NOT was_kept) AS n_missing,
    CASE bool_and(is_stored) WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE status END
        AS final_status,
    count(*) FILTER (is_stored) AS n_snapshots,
    coalesce(sum(stored_bytes) FILTER (is_stored), 0)::BIGINT AS payload_bytes
FROM ingest_run_audit LEFT JOIN resumed USING (run_id)
WHERE job IN ('carbon_backfill', 'elexon_backfill', 'demand_backfill', 'neso_backfill')
GROUP BY run_id, job, n_planned, status
