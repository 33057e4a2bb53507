-- National carbon intensity, on the UTC clock.
SELECT
    ingested_at,
    start_time,
    end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period,
    intensity_index,
    intensity_forecast,
    intensity_actual
FROM national_rows
WHERE NOT rejected
