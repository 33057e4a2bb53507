-- Each launch with its bounds read both ways, and whether it can be carried out.
SELECT
    *,
    london_date(started_at) AS today,
    IF(range_from IS NULL, DATE '2024-01-01', read_date(range_from)) AS first_day,
    IF(range_to IS NULL, today, read_date(range_to)) AS last_day,
    IF(range_from IS NULL, TIMESTAMPTZ '2024-01-01T00:00:00Z', read_instant(range_from)) AS since,
    IF(range_to IS NULL, started_at, read_instant(range_to)) AS until,
    coalesce(CASE
        WHEN job = 'carbon_backfill' THEN since <= until
        WHEN job IN ('elexon_backfill', 'demand_backfill') THEN first_day <= last_day
        WHEN job = 'elexon_range' THEN range_from || range_to IS NOT NULL AND CASE
            WHEN endpoint IN ('market-index', 'demand-forecast') THEN since <= until
            WHEN endpoint IN ('imbalance', 'demand-outturn') THEN first_day <= last_day
        END
        ELSE job IN (
            'carbon_latest', 'elexon_latest', 'neso_latest', 'neso_backfill',
            'carbon_sweep', 'elexon_sweep_interim', 'elexon_sweep_initial'
        )
    END, false) AS is_valid
FROM ingest_runs
