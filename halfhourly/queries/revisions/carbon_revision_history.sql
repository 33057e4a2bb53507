-- Each change of a half hour's national intensity, by receipt.
WITH versions AS (
    SELECT * FROM stg_ci_national
    WHERE start_time IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY start_time, ingested_at
        ORDER BY
            intensity_index DESC NULLS LAST,
            intensity_forecast DESC NULLS LAST,
            intensity_actual DESC NULLS LAST
    )
),
changes AS (
    SELECT * FROM versions
    WINDOW in_order AS (PARTITION BY start_time ORDER BY ingested_at)
    QUALIFY row_number() OVER in_order = 1
        OR intensity_index IS DISTINCT FROM lag(intensity_index) OVER in_order
        OR intensity_forecast IS DISTINCT FROM lag(intensity_forecast) OVER in_order
        OR intensity_actual IS DISTINCT FROM lag(intensity_actual) OVER in_order
)
SELECT
    start_time,
    (row_number() OVER in_order)::INTEGER AS revision,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_order AS valid_to,
    intensity_index, intensity_forecast, intensity_actual
FROM changes
WINDOW in_order AS (PARTITION BY start_time ORDER BY ingested_at)
