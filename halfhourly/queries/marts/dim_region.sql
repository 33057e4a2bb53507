-- Each region with its most recent names.
SELECT
    region_id,
    any_value(region_name ORDER BY start_time DESC) AS region_name,
    any_value(region_shortname ORDER BY start_time DESC) AS region_shortname,
    count(DISTINCT region_name) AS n_names,
    min(start_time) AS first_start,
    max(start_time) AS last_start
FROM latest_ci_regional
GROUP BY region_id
