-- How each request ends against the recorded replies.
WITH replies AS (
    SELECT * FROM source_replies
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY url, served_from)
),
met AS (
    SELECT run_id, seq, asked.url, IF(reply_id IS NULL, [404], statuses) AS statuses, body
    FROM (SELECT * FROM build_requests JOIN ingest_runs USING (run_id)) AS asked
    ASOF LEFT JOIN replies ON asked.url = replies.url AND started_at >= served_from
),
tried AS (
    SELECT *,
        [n FOR n IN [1, 2, 3, 4] IF statuses[n] < 500 AND statuses[n] NOT IN (0, 429)][1]
            AS decisive
    FROM met
)
SELECT
    run_id, seq, url,
    CASE
        WHEN url IS NULL THEN 'no_route'
        WHEN decisive IS NULL THEN 'exhausted'
        WHEN statuses[decisive] >= 400 THEN 'refused'
        WHEN json_valid(body) THEN 'ok'
        ELSE 'not_json'
    END AS result,
    IF(url IS NULL, 0, coalesce(decisive, 4)) AS attempts,
    [0, 0, 1, 3, 7][attempts + 1] AS wait_seconds,
    IF(result = 'ok', body, NULL) AS payload
FROM tried
