-- Range requests that tile the gaps of three series.
WITH limits (series, endpoint, longest) AS (
    VALUES
        ('intensity_actual', 'national', to_hours(14 * 24)),
        ('renewable_perc', 'generation', to_hours(14 * 24)),
        ('market_price', 'market-index', to_hours(7 * 24))
),
chunks AS (
    SELECT *, unnest(range(gap_start, gap_end, longest)) AS chunk_start
    FROM gap_runs JOIN limits USING (series)
)
SELECT
    endpoint,
    chunk_start,
    least(chunk_start + longest, gap_end) AS chunk_end,
    gap_start,
    row_number() OVER (PARTITION BY endpoint, gap_start ORDER BY chunk_start)::INTEGER AS chunk_no,
    replace(
        replace(url_template, '{from}', minute_text(chunk_start)), '{to}', minute_text(chunk_end)
    ) AS url
FROM chunks JOIN feed_catalog USING (endpoint)
WHERE kind = 'range'
