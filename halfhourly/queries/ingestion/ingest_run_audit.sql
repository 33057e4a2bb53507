-- What each launch planned, landed and failed on.
SELECT
    run_id, launches.job, launches.started_at,
    CASE
        WHEN NOT is_valid THEN 'rejected'
        WHEN bool_or(outcome = 'failed') THEN 'failed'
        ELSE 'ok'
    END AS status,
    count(seq) AS n_planned,
    count(*) FILTER (outcome = 'landed') AS n_landed,
    coalesce(sum(attempts) FILTER (outcome != 'skipped'), 0)::BIGINT AS n_attempts,
    any_value(url) FILTER (outcome = 'failed') AS failed_url,
    any_value(result) FILTER (outcome = 'failed') AS failure
FROM launch_bounds AS launches LEFT JOIN request_outcomes USING (run_id)
GROUP BY run_id, launches.job, launches.started_at, is_valid
