-- Each launch after a crash three quarters through it, and after a repeat half an hour later.
WITH before_the_crash AS (
    SELECT * FROM request_outcomes QUALIFY seq <= ceil(3 * count(*) OVER (PARTITION BY run_id) / 4)
),
first_passes AS (
    SELECT
        run_id,
        IF(count(seq) < n_planned AND NOT bool_or(outcome = 'failed'), 'interrupted', status)
            AS first_status,
        count(payload) AS n_kept,
        coalesce(sum(strlen(payload)), 0) AS kept_bytes
    FROM ingest_run_audit LEFT JOIN before_the_crash USING (run_id)
    GROUP BY run_id, status, n_planned
),
replies AS (
    SELECT
        url, served_from, strlen(body) AS n_bytes,
        [s FOR s IN statuses[1:4] IF s < 500 AND s NOT IN (0, 429)][1] < 400 AND json_valid(body)
            AS succeeds
    FROM source_replies
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY url, served_from)
),
repeated AS (
    SELECT run_id, seq, url, started_at + INTERVAL 30 MINUTE AS due_at
    FROM request_outcomes JOIN first_passes USING (run_id)
    WHERE first_status IN ('interrupted', 'failed')
),
repeats AS (
    SELECT
        run_id, n_bytes, bool_and(succeeds IS TRUE) OVER (PARTITION BY run_id ORDER BY seq) AS lands
    FROM repeated ASOF LEFT JOIN replies ON repeated.url = replies.url AND due_at >= served_from
)
SELECT
    run_id, first_status, n_kept,
    CASE bool_and(lands) WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE first_status END
        AS final_status,
    n_kept + count(*) FILTER (lands) AS n_snapshots,
    (kept_bytes + coalesce(sum(n_bytes) FILTER (lands), 0))::BIGINT AS payload_bytes
FROM first_passes LEFT JOIN repeats USING (run_id)
GROUP BY run_id, first_status, n_kept, kept_bytes
