-- The backfills' chunks, numbered within each run and feed.
SELECT
    run_id,
    feed AS endpoint,
    row_number() OVER (PARTITION BY run_id, feed ORDER BY chunk_start)::INTEGER AS chunk_no,
    chunk_start,
    chunk_end
FROM backfill_chunks
