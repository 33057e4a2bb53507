-- The monthly error of the carbon intensity forecast.
SELECT
    utc_month(start_time) AS month_start,
    count(*) AS n,
    avg(forecast - actual) AS bias,
    avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ^ 2)) AS rmse,
    100 * avg(abs(forecast - actual) / abs(nullif(actual, 0))) AS mape
FROM (
    SELECT start_time, intensity_forecast::BIGINT AS forecast, intensity_actual::BIGINT AS actual
    FROM latest_ci_national
)
WHERE forecast IS NOT NULL AND actual IS NOT NULL
GROUP BY ALL
