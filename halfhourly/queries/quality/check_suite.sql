-- All 126 assertions with their failures and status.
WITH verdicts (model, check_name, column_name, failures, severity) AS (
    SELECT model, 'not_null', column_name, failures, severity FROM check_not_null
    UNION ALL
    SELECT model, 'accepted_range', column_name, failures, 'error' FROM check_accepted_range
    UNION ALL
    SELECT model, 'at_least_one', 'ingested_at', IF(passed, 0, 1), 'error' FROM check_at_least_one
    UNION ALL
    SELECT model, 'accepted_values', column_name, count(bad_value), 'error'
    FROM accepted_labels LEFT JOIN check_accepted_values USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL
    SELECT model, 'unique_combination', 'grain', count(n_rows), 'error'
    FROM check_at_least_one LEFT JOIN check_unique_combination USING (model)
    GROUP BY model
    UNION ALL
    SELECT model, 'unique', column_name, count(n_rows), 'error'
    FROM (SELECT 'settlement_spine' AS model, unnest(['start_time', 'end_time']) AS column_name)
    LEFT JOIN check_unique USING (model, column_name)
    GROUP BY model, column_name
)
SELECT * EXCLUDE (severity), IF(failures = 0, 'pass', severity) AS status FROM verdicts
