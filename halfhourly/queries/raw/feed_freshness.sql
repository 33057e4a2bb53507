-- Each feed's last response, last valid one and last valid one that was no copy.
SELECT
    source_name, endpoint,
    max(ingested_at) AS last_received,
    max(ingested_at) FILTER (status = 'valid') AS last_valid,
    max(ingested_at) FILTER (status = 'valid' AND copy_no = 1) AS last_new,
    (epoch_us(last_received) - epoch_us(last_new)) // 1_000_000 AS stale_seconds
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY source_name, endpoint, payload ORDER BY ingested_at)
            AS copy_no
    FROM raw_snapshots JOIN validate_snapshots USING (source_name, id, endpoint, ingested_at)
)
GROUP BY source_name, endpoint
