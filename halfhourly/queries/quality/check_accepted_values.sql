-- Labels outside their enumeration.
SELECT model, column_name, bad_value, count(*) AS n_rows
FROM (
    SELECT model, column_name, labels, CASE column_name
        WHEN 'intensity_index' THEN intensity_index
        WHEN 'data_provider' THEN data_provider
        WHEN 'forecast_actual_indicator' THEN forecast_actual_indicator
        WHEN 'settlement_period' THEN settlement_period::VARCHAR
    END AS bad_value
    FROM checked_rows JOIN accepted_labels USING (model)
)
WHERE NOT list_contains(labels, bad_value)
GROUP BY ALL
