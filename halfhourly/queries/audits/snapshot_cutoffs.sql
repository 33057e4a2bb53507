-- How far settled data reached in each portal snapshot.
WITH starts AS (
    SELECT
        id,
        london_midnight(local_date) + to_minutes((local_period::BIGINT - 1) * 30) AS start_time,
        coalesce(forecast_actual_indicator, 'A') = 'A' AS is_settled
    FROM portal_rows
    WHERE NOT rejected
),
cutoffs AS (
    SELECT
        id, ingested_at,
        max(start_time) AS newest_start,
        max(start_time) FILTER (is_settled) AS settled_cutoff
    FROM neso_raw LEFT JOIN starts USING (id)
    GROUP BY ALL
)
SELECT
    *,
    floor((epoch_us(ingested_at) - epoch_us(settled_cutoff)) / 1e6)::BIGINT AS lag_seconds,
    settled_cutoff IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM cutoffs AS earlier
        WHERE (earlier.ingested_at, earlier.id) < (own.ingested_at, own.id)
            AND earlier.settled_cutoff >= own.settled_cutoff
    ) AS advanced
FROM cutoffs AS own
