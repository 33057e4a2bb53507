-- Nulls per column that ought to be filled.
WITH null_counts AS (
    SELECT 'stg_ci_national' AS model, count(*) - count(COLUMNS(*))
    FROM stg_ci_national
    UNION ALL BY NAME
    SELECT 'stg_ci_national_generation' AS model, count(*) - count(COLUMNS(*))
    FROM stg_ci_national_generation
    UNION ALL BY NAME
    SELECT 'stg_ci_regional' AS model, count(*) - count(COLUMNS(*))
    FROM stg_ci_regional
    UNION ALL BY NAME
    SELECT 'stg_ci_regional_generation' AS model, count(*) - count(COLUMNS(*))
    FROM stg_ci_regional_generation
    UNION ALL BY NAME
    SELECT 'stg_elexon_imbalance' AS model, count(*) - count(COLUMNS(*))
    FROM stg_elexon_imbalance
    UNION ALL BY NAME
    SELECT 'stg_elexon_market_index' AS model, count(*) - count(COLUMNS(*))
    FROM stg_elexon_market_index
    UNION ALL BY NAME
    SELECT 'stg_elexon_demand_forecast' AS model, count(*) - count(COLUMNS(*))
    FROM stg_elexon_demand_forecast
    UNION ALL BY NAME
    SELECT 'stg_elexon_demand_outturn' AS model, count(*) - count(COLUMNS(*))
    FROM stg_elexon_demand_outturn
    UNION ALL BY NAME
    SELECT 'stg_neso' AS model, count(*) - count(COLUMNS(*))
    FROM stg_neso
    UNION ALL BY NAME
    SELECT 'settlement_spine' AS model, count(*) - count(COLUMNS(*))
    FROM settlement_spine
)
SELECT
    model, column_name,
    CASE
        WHEN model = 'stg_ci_national' AND column_name = 'intensity_forecast' THEN 'warn'
        WHEN column_name IN ('region_name', 'region_shortname', 'scottish_transfer') THEN 'warn'
        WHEN ends_with(column_name, '_flow') THEN 'warn'
        ELSE 'error'
    END AS severity,
    failures
FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
WHERE column_name NOT IN ('intensity_actual', 'forecast_lead_seconds')
    AND NOT (column_name = 'end_time' AND starts_with(model, 'stg_elexon'))
