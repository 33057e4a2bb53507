-- All nine staging models stacked; a column that a model lacks is null in its rows.
SELECT 'stg_ci_national' AS model, * FROM stg_ci_national
UNION ALL BY NAME
SELECT 'stg_ci_national_generation' AS model, * FROM stg_ci_national_generation
UNION ALL BY NAME
SELECT 'stg_ci_regional' AS model, * FROM stg_ci_regional
UNION ALL BY NAME
SELECT 'stg_ci_regional_generation' AS model, * FROM stg_ci_regional_generation
UNION ALL BY NAME
SELECT 'stg_elexon_imbalance' AS model, * FROM stg_elexon_imbalance
UNION ALL BY NAME
SELECT 'stg_elexon_market_index' AS model, * FROM stg_elexon_market_index
UNION ALL BY NAME
SELECT 'stg_elexon_demand_forecast' AS model, * FROM stg_elexon_demand_forecast
UNION ALL BY NAME
SELECT 'stg_elexon_demand_outturn' AS model, * FROM stg_elexon_demand_outturn
UNION ALL BY NAME
SELECT 'stg_neso' AS model, * FROM stg_neso
