-- The error of the last demand forecast published at least so many hours ahead.
SELECT
    horizon_hours::INTEGER AS horizon_hours,
    count(*) AS n,
    avg(forecast - actual) AS bias,
    avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ^ 2)) AS rmse,
    100 * avg(abs(forecast - actual) / abs(nullif(actual, 0))) AS mape
FROM (
    SELECT *
    FROM scored_publications JOIN range(25) AS horizons (horizon_hours)
        ON lead_hours >= horizon_hours
    QUALIFY publish_time = max(publish_time) OVER (PARTITION BY start_time, horizon_hours)
)
GROUP BY ALL
