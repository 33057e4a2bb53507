-- The renewable and the total percentage of national generation. A sum that doesn't fit is null.
SELECT
    start_time,
    TRY_CAST(
        coalesce(sum(fuel_perc) FILTER (fuel IN ('wind', 'solar', 'hydro')), 0) AS DECIMAL(18, 6)
    ) AS renewable_perc,
    TRY_CAST(coalesce(sum(fuel_perc), 0) AS DECIMAL(18, 6)) AS total_perc
FROM latest_national_generation
GROUP BY start_time
