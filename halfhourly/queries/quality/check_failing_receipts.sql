-- Per check and time of receipt, the staged rows that break it.
WITH cells AS (
    FROM (
        SELECT model, ingested_at AS receipt, start_time AS half_hour,
            COLUMNS(* EXCLUDE (model))::VARCHAR
        FROM staged_rows
    ) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (model, receipt, half_hour)))
    )
), offences AS (
    SELECT model, 'not_null' AS check_name, column_name, severity, receipt, half_hour, 1 AS n_rows
    FROM cells JOIN check_not_null USING (model, column_name)
    WHERE cell IS NULL
    UNION ALL
    SELECT model, 'accepted_values', column_name, 'error', receipt, half_hour, 1
    FROM cells JOIN accepted_labels USING (model, column_name)
    WHERE NOT list_contains(labels, cell)
    UNION ALL
    SELECT model, 'accepted_range', column_name, 'error', receipt, half_hour, 1
    FROM cells JOIN accepted_bounds USING (model, column_name)
    WHERE TRY_CAST(cell AS DECIMAL(18, 6)) NOT BETWEEN low AND high
    UNION ALL
    SELECT model, 'unique_combination', 'grain', 'error', ingested_at, start_time, n_rows
    FROM check_unique_combination
)
SELECT
    model, check_name, column_name, severity, receipt AS ingested_at,
    sum(n_rows)::BIGINT AS n_rows,
    min(half_hour) AS first_start,
    max(half_hour) AS last_start
FROM offences
GROUP BY ALL
