-- The rows of the staging models and the calendar, stacked.
SELECT * FROM staged_rows
UNION ALL BY NAME
SELECT 'settlement_spine' AS model, * FROM settlement_spine
