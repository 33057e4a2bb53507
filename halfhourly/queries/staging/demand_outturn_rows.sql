-- Measured demand, with the rows that have an unreadable value marked as rejected.
WITH texts AS (
    SELECT
        id, ingested_at,
        record ->> '$.startTime' AS start_time_text,
        record ->> '$.publishTime' AS publish_time_text,
        record ->> '$.initialDemandOutturn' AS national_demand_text,
        record ->> '$.initialTransmissionSystemDemandOutturn' AS transmission_system_demand_text
    FROM snapshot_records
    WHERE source_name = 'elexon' AND endpoint = 'demand-outturn'
)
SELECT
    id, ingested_at,
    read_instant(start_time_text) AS start_time,
    read_instant(publish_time_text) AS publish_time,
    read_number(national_demand_text) AS national_demand,
    read_number(transmission_system_demand_text) AS transmission_system_demand,
    (start_time IS NULL AND start_time_text IS NOT NULL)
        OR (publish_time IS NULL AND publish_time_text IS NOT NULL)
        OR (national_demand IS NULL AND national_demand_text IS NOT NULL)
        OR (transmission_system_demand IS NULL AND transmission_system_demand_text IS NOT NULL)
        AS rejected
FROM texts
