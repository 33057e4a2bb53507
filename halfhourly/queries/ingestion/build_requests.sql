-- Every request of every valid launch, in order.
WITH runs AS (SELECT * FROM launch_bounds WHERE is_valid),
asked (run_id, step, place, endpoint, kind, bound_from, bound_to) AS (
    SELECT
        run_id, unnest([1, 2, 3]), 0, unnest(['generation', 'national', 'regional']), 'latest',
        NULL, NULL
    FROM runs WHERE job = 'carbon_latest'
    UNION ALL
    SELECT run_id, 1, 0, 'demand', 'latest', NULL, NULL FROM runs WHERE job = 'neso_latest'
    UNION ALL
    SELECT run_id, 1, epoch(day), 'imbalance', 'range', day::VARCHAR, day::VARCHAR
    FROM imbalance_dates
    UNION ALL
    SELECT
        run_id, unnest([2, 3]), 0, unnest(['market-index', 'demand-forecast']), 'range',
        minute_text(started_at - INTERVAL 2 HOUR), minute_text(started_at)
    FROM runs WHERE job = 'elexon_latest'
    UNION ALL
    SELECT run_id, 4, 0, 'demand-outturn', 'range', (today - 1)::VARCHAR, today::VARCHAR
    FROM runs WHERE job = 'elexon_latest'
    UNION ALL
    SELECT
        run_id, unnest([1, 2]), 0, unnest(['generation', 'national']), 'range',
        minute_text(started_at - INTERVAL 48 HOUR), minute_text(started_at)
    FROM runs WHERE job = 'carbon_sweep'
    UNION ALL
    SELECT
        run_id, step, epoch(chunk_start), feed, 'range',
        IF(feed = 'demand-outturn', utc_date(chunk_start)::VARCHAR, minute_text(chunk_start)),
        IF(feed = 'demand-outturn', utc_date(chunk_end)::VARCHAR, minute_text(chunk_end))
    FROM backfill_chunks
    UNION ALL
    SELECT run_id, 1, generate_subscripts(years, 1), 'demand', unnest(years)::VARCHAR, NULL, NULL
    FROM (SELECT *, IF(len(year_list) > 0, year_list, [2024, 2025, 2026]) AS years FROM runs)
    WHERE job = 'neso_backfill'
    UNION ALL
    SELECT
        run_id, 1, 0, endpoint, 'range',
        IF(endpoint = 'demand-outturn', first_day::VARCHAR, minute_text(since)),
        IF(endpoint = 'demand-outturn', last_day::VARCHAR, minute_text(until))
    FROM runs WHERE job = 'elexon_range' AND endpoint != 'imbalance'
)
SELECT
    run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY step, place)::INTEGER AS seq,
    sources.source_name,
    endpoint, bound_from, bound_to,
    replace(replace(url_template, '{from}', ifnull(bound_from, '')), '{to}', ifnull(bound_to, ''))
        AS url
FROM asked
LEFT JOIN feed_catalog USING (endpoint, kind)
LEFT JOIN (SELECT DISTINCT endpoint, source_name FROM feed_catalog) AS sources USING (endpoint)
