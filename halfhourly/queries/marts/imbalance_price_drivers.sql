-- The imbalance price's monthly correlation with, and slope on, each factor.
SELECT
    utc_month(start_time) AS month_start,
    driver,
    count(*) AS n,
    IF(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
    IF(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope
FROM (SELECT *, system_buy_price AS y FROM half_hour_fact)
UNPIVOT (x FOR driver IN (national_demand, renewable_perc))
WHERE y IS NOT NULL
GROUP BY ALL
