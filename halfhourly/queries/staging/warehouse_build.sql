-- Each model's size and span, and how its checks went.
WITH sizes AS (
    SELECT model, count(*) AS n_rows, min(start_time) AS first_start, max(start_time) AS last_start
    FROM checked_rows
    GROUP BY model
),
verdicts AS (
    SELECT
        model,
        count(*) AS n_checks,
        count(*) FILTER (status = 'warn') AS n_warned,
        count(*) FILTER (status = 'error') AS n_failed
    FROM check_suite
    GROUP BY model
)
SELECT
    model, coalesce(n_rows, 0) AS n_rows, first_start, last_start, n_checks, n_warned, n_failed,
    CASE WHEN n_failed > 0 THEN 'error' WHEN n_warned > 0 THEN 'warn' ELSE 'pass' END AS status
FROM verdicts LEFT JOIN sizes USING (model)
