-- The instants of the seven UTC feeds, numbered on both clocks.
SELECT DISTINCT
    start_time, start_time + INTERVAL 30 MINUTE AS end_time, settlement_date, settlement_period,
    london_date(start_time) AS local_date,
    floor((epoch(start_time) - epoch(london_midnight(local_date))) / 1800)::INTEGER + 1
        AS local_period
FROM staged_rows
WHERE start_time IS NOT NULL AND model NOT IN ('stg_neso', 'stg_ci_regional_generation')
