-- Each snapshot with whatever lies where its records should be.
SELECT
    * EXCLUDE (payload),
    json_valid(payload) AS is_json,
    CASE WHEN json_valid(payload)
        THEN json_extract(payload, IF(source_name = 'neso', '$.result.records', '$.data'))
    END AS records
FROM raw_snapshots
