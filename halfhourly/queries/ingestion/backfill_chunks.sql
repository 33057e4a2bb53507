-- The chunks into which each backfill cuts its span, feed by feed.
WITH limits (job, step, feed, days) AS (
    VALUES
        ('carbon_backfill', 1, 'generation', 14),
        ('carbon_backfill', 2, 'national', 14),
        ('carbon_backfill', 3, 'regional', 7),
        ('elexon_backfill', 2, 'market-index', 7),
        ('elexon_backfill', 3, 'demand-outturn', 28),
        ('elexon_backfill', 4, 'demand-forecast', 1),
        ('demand_backfill', 1, 'demand-outturn', 28),
        ('demand_backfill', 2, 'demand-forecast', 1)
),
spans AS (
    SELECT
        run_id, step, feed, to_hours(24 * days) AS longest,
        IF(job = 'carbon_backfill', since, london_midnight(first_day)) AS span_start,
        IF(job = 'carbon_backfill', until, london_midnight(last_day + 1)) AS span_end
    FROM launch_bounds JOIN limits USING (job)
    WHERE is_valid
)
SELECT run_id, step, feed, chunk_start, least(chunk_start + longest, span_end) AS chunk_end
FROM (SELECT *, unnest(range(span_start, span_end, longest)) AS chunk_start FROM spans)
