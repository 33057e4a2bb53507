-- Each request's outcome in its run and in that run's repeat half an hour later.
WITH replies AS (
    SELECT
        url, served_from,
        [s FOR s IN statuses[1:4] IF s < 500 AND s NOT IN (0, 429)][1] < 400 AND json_valid(body)
            AS succeeds
    FROM source_replies
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY url, served_from)
),
repeated AS (
    SELECT run_id, seq, url, started_at + INTERVAL 30 MINUTE AS due_at
    FROM request_outcomes
    QUALIFY bool_or(outcome = 'failed') OVER (PARTITION BY run_id)
),
repeats AS (
    SELECT run_id, seq, CASE
        WHEN bool_or(succeeds IS NOT TRUE) OVER earlier THEN 'skipped'
        WHEN succeeds THEN 'landed'
        ELSE 'failed'
    END AS second_outcome
    FROM repeated ASOF LEFT JOIN replies ON repeated.url = replies.url AND due_at >= served_from
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    run_id, seq, endpoint, url, outcome AS first_outcome, second_outcome,
    (IF(outcome = 'landed', 1, 0) + IF(second_outcome = 'landed', 1, 0))::BIGINT AS n_snapshots
FROM request_outcomes LEFT JOIN repeats USING (run_id, seq)
