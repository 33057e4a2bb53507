-- The columns that have an enumeration, and its members.
SELECT
    unnest(['stg_ci_national', 'stg_ci_regional']) AS model,
    'intensity_index' AS column_name,
    ['very low', 'low', 'moderate', 'high', 'very high'] AS labels
UNION ALL
SELECT 'stg_elexon_market_index', 'data_provider', ['APXMIDP', 'N2EXMIDP']
UNION ALL
SELECT 'stg_neso', 'forecast_actual_indicator', ['A', 'F']
UNION ALL
SELECT 'settlement_spine', 'settlement_period', generate_series(1, 48)::VARCHAR[]
