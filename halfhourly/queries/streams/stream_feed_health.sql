-- Each feed's volume and bad responses per half hour of receipt.
SELECT
    source_name, endpoint,
    to_timestamp(floor(epoch(ingested_at) / 1800) * 1800) AS window_start,
    count(*) AS n_snapshots,
    count(*) FILTER (status != 'valid') AS n_invalid,
    coalesce(sum(n_records), 0)::BIGINT AS n_records,
    bool_and(status != 'valid') AS alert
FROM validate_snapshots
GROUP BY ALL
