-- Regional carbon intensity, on the UTC clock.
SELECT
    ingested_at,
    start_time,
    end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period,
    region_id,
    region_name,
    region_shortname,
    intensity_index,
    intensity_forecast
FROM regional_rows
WHERE NOT rejected
