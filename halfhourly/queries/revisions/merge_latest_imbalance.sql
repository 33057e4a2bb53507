-- The latest imbalance values once the envelopes are merged in. A stored row wins a tie.
WITH records AS (
    SELECT ingested_at, unnest(json_extract(payload, '$.data[*]')) AS record
    FROM accepted_envelopes
    WHERE source_name = 'elexon' AND endpoint = 'imbalance'
),
incoming AS (
    SELECT
        read_instant(record ->> 'startTime') AS start_time,
        read_instant(record ->> 'createdDateTime') AS created_datetime,
        ingested_at,
        read_number(record ->> 'systemBuyPrice') AS system_buy_price,
        read_number(record ->> 'systemSellPrice') AS system_sell_price,
        read_number(record ->> 'netImbalanceVolume') AS net_imbalance_volume
    FROM records
    WHERE start_time IS NOT NULL
        AND (created_datetime IS NULL) = ((record ->> 'createdDateTime') IS NULL)
        AND (system_buy_price IS NULL) = ((record ->> 'systemBuyPrice') IS NULL)
        AND (system_sell_price IS NULL) = ((record ->> 'systemSellPrice') IS NULL)
        AND (net_imbalance_volume IS NULL) = ((record ->> 'netImbalanceVolume') IS NULL)
)
SELECT
    * EXCLUDE (is_stored),
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY start_time) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM (SELECT *, true AS is_stored FROM latest_imbalance UNION ALL SELECT *, false FROM incoming)
QUALIFY 1 = row_number() OVER (
    PARTITION BY start_time
    ORDER BY
        created_datetime DESC NULLS LAST,
        ingested_at DESC NULLS LAST,
        system_buy_price DESC NULLS LAST,
        system_sell_price DESC NULLS LAST,
        net_imbalance_volume DESC NULLS LAST,
        is_stored DESC NULLS LAST
)
