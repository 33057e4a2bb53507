-- Values under and over their physical range.
SELECT
    model, column_name,
    count(*) FILTER (amount < low) AS n_below,
    count(*) FILTER (amount > high) AS n_above,
    n_below + n_above AS failures
FROM (
    SELECT bounds.*, CASE column_name
        WHEN 'settlement_period' THEN settlement_period
        WHEN 'intensity_forecast' THEN intensity_forecast
        WHEN 'intensity_actual' THEN intensity_actual
        WHEN 'fuel_perc' THEN fuel_perc
    END AS amount
    FROM accepted_bounds AS bounds LEFT JOIN staged_rows USING (model)
)
GROUP BY model, column_name
