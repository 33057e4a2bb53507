-- Whether each staging model has any rows.
SELECT model, n_values, n_values >= 1 AS passed
FROM (
    SELECT 'stg_ci_national', count(ingested_at) FROM stg_ci_national
    UNION ALL
    SELECT 'stg_ci_national_generation', count(ingested_at) FROM stg_ci_national_generation
    UNION ALL
    SELECT 'stg_ci_regional', count(ingested_at) FROM stg_ci_regional
    UNION ALL
    SELECT 'stg_ci_regional_generation', count(ingested_at) FROM stg_ci_regional_generation
    UNION ALL
    SELECT 'stg_elexon_imbalance', count(ingested_at) FROM stg_elexon_imbalance
    UNION ALL
    SELECT 'stg_elexon_market_index', count(ingested_at) FROM stg_elexon_market_index
    UNION ALL
    SELECT 'stg_elexon_demand_forecast', count(ingested_at) FROM stg_elexon_demand_forecast
    UNION ALL
    SELECT 'stg_elexon_demand_outturn', count(ingested_at) FROM stg_elexon_demand_outturn
    UNION ALL
    SELECT 'stg_neso', count(ingested_at) FROM stg_neso
) AS counts (model, n_values)
