-- Rejected and kept rows per model and snapshot that lost any.
SELECT
    model, id, ingested_at,
    count(*) FILTER (rejected) AS n_rejected,
    count(*) FILTER (NOT rejected) AS n_kept
FROM (
    SELECT 'stg_ci_national' AS model, id, ingested_at, rejected FROM national_rows
    UNION ALL
    SELECT 'stg_ci_national_generation', id, ingested_at, rejected FROM national_mix_rows
    UNION ALL
    SELECT 'stg_ci_regional', id, ingested_at, rejected FROM regional_rows
    UNION ALL
    SELECT 'stg_ci_regional_generation', id, ingested_at, rejected FROM regional_mix_rows
    UNION ALL
    SELECT 'stg_elexon_imbalance', id, ingested_at, rejected FROM imbalance_rows
    UNION ALL
    SELECT 'stg_elexon_market_index', id, ingested_at, rejected FROM market_index_rows
    UNION ALL
    SELECT 'stg_elexon_demand_forecast', id, ingested_at, rejected FROM demand_forecast_rows
    UNION ALL
    SELECT 'stg_elexon_demand_outturn', id, ingested_at, rejected FROM demand_outturn_rows
    UNION ALL
    SELECT 'stg_neso', id, ingested_at, rejected FROM portal_rows
)
GROUP BY ALL
HAVING n_rejected > 0
