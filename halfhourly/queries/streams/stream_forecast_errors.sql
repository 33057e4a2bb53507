-- The error of the last demand forecast published at least an hour ahead.
SELECT
    start_time, publish_time,
    forecast AS national_demand_forecast,
    actual AS national_demand,
    (forecast - actual)::DECIMAL(18, 6) AS error_mw
FROM scored_publications
WHERE lead_hours >= 1
QUALIFY publish_time = max(publish_time) OVER (PARTITION BY start_time)
