-- The columns that have a physical range, and its ends.
SELECT model, 'settlement_period' AS column_name, 1 AS low, 48 AS high FROM check_at_least_one
UNION ALL
VALUES
    ('stg_ci_national', 'intensity_forecast', 0, 937),
    ('stg_ci_national', 'intensity_actual', 0, 937),
    ('stg_ci_regional', 'intensity_forecast', 0, 937),
    ('stg_ci_national_generation', 'fuel_perc', 0, 100),
    ('stg_ci_regional_generation', 'fuel_perc', 0, 100)
