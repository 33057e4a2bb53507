-- Runs of polling slots in which a feed landed nothing.
WITH served AS (
    SELECT DISTINCT
        source_name, endpoint,
        IF(source_name = 'neso', 12 * 3600, 1800) AS seconds,
        floor((epoch(ingested_at) - 10 * 3600) / seconds) * seconds + 10 * 3600 AS slot_start
    FROM raw_snapshots
)
SELECT
    source_name, endpoint,
    to_timestamp(slot_start + seconds) AS outage_start,
    to_timestamp(next_start) AS outage_end,
    ((next_start - slot_start) / seconds - 1)::BIGINT AS n_missed
FROM (
    SELECT *,
        lead(slot_start) OVER (PARTITION BY source_name, endpoint ORDER BY slot_start) AS next_start
    FROM served
)
WHERE n_missed > 0
