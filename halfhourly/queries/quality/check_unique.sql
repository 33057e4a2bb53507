-- Repeats among the calendar's bounds and the raw tables' receipt times.
SELECT model, column_name, repeated_value, count(*) AS n_rows
FROM (
    SELECT 'settlement_spine', 'start_time', start_time FROM settlement_spine
    UNION ALL
    SELECT 'settlement_spine', 'end_time', end_time FROM settlement_spine
    UNION ALL
    SELECT source_name || '_raw', 'ingested_at', ingested_at FROM raw_snapshots
) AS candidates (model, column_name, repeated_value)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
