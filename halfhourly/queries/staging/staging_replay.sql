-- The staged rows per model and date of receipt, once a winter's regional and imbalance envelopes
-- have been replayed into them.
WITH records AS (
    SELECT endpoint, ingested_at, unnest(json_extract(payload, '$.data[*]')) AS record
    FROM accepted_envelopes
    WHERE (source_name, endpoint) IN (('carbon_intensity', 'regional'), ('elexon', 'imbalance'))
),
regions AS (
    SELECT ingested_at, read_instant(record ->> 'from') AS start_time, region
    FROM (SELECT *, unnest(json_extract(record, '$.regions[*]')) AS region FROM records)
    WHERE endpoint = 'regional'
        AND (start_time IS NULL) = ((record ->> 'from') IS NULL)
        AND (read_instant(record ->> 'to') IS NULL) = ((record ->> 'to') IS NULL)
        AND (read_integer(region ->> 'regionid') IS NULL) = ((region ->> 'regionid') IS NULL)
),
late AS (
    SELECT 'stg_ci_regional' AS model, ingested_at, start_time
    FROM (SELECT *, region ->> '$.intensity.forecast' AS forecast FROM regions)
    WHERE (read_integer(forecast) IS NULL) = (forecast IS NULL)
    UNION ALL
    SELECT 'stg_ci_regional_generation', ingested_at, start_time
    FROM (SELECT *, unnest(json_extract(region, '$.generationmix[*]')) AS mix FROM regions)
    WHERE (read_number(mix ->> 'perc') IS NULL) = ((mix ->> 'perc') IS NULL)
    UNION ALL
    SELECT 'stg_elexon_imbalance', ingested_at, read_instant(record ->> 'startTime')
    FROM records
    WHERE endpoint = 'imbalance'
        AND [] = [
            text FOR text IN record ->> ['$.startTime', '$.createdDateTime']
            IF text IS NOT NULL AND read_instant(text) IS NULL
        ]
        AND [] = [
            text
            FOR text IN record ->> ['$.systemBuyPrice', '$.systemSellPrice', '$.netImbalanceVolume']
            IF text IS NOT NULL AND read_number(text) IS NULL
        ]
),
both_kinds AS (
    SELECT
        *,
        model IN ('stg_ci_regional', 'stg_ci_regional_generation', 'stg_elexon_imbalance')
            AND ingested_at >= TIMESTAMPTZ '2024-10-27 12:00:00Z'
            AND ingested_at < TIMESTAMPTZ '2025-03-30 12:00:00Z' AS is_replayed
    FROM (
        SELECT model, ingested_at, start_time, true AS was_stored FROM staged_rows
        UNION ALL
        SELECT *, false FROM late
    )
)
SELECT
    model, utc_date(ingested_at) AS ingest_date,
    count(*) AS n_rows,
    count(DISTINCT start_time) AS n_periods,
    count(*) FILTER (was_stored) AS n_before,
    count(*) FILTER (is_replayed) AS n_replayed
FROM both_kinds
WHERE was_stored OR is_replayed
GROUP BY ALL
