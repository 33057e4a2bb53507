-- The regional fuel mix, on the UTC clock.
SELECT
    ingested_at,
    start_time,
    end_time,
    utc_date(start_time) AS settlement_date,
    utc_period(start_time) AS settlement_period,
    region_id,
    fuel,
    fuel_perc
FROM regional_mix_rows
WHERE NOT rejected
