-- The portal's demand and flows, with the rows that have an unreadable value marked as rejected.
WITH texts AS (
    SELECT
        id, ingested_at,
        record ->> '$.SETTLEMENT_DATE' AS local_date_text,
        record ->> '$.SETTLEMENT_PERIOD' AS local_period_text,
        record ->> '$.FORECAST_ACTUAL_INDICATOR' AS forecast_actual_indicator_text,
        record ->> '$.ND' AS national_demand_text,
        record ->> '$.TSD' AS transmission_system_demand_text,
        record ->> '$.ENGLAND_WALES_DEMAND' AS england_wales_demand_text,
        record ->> '$.EMBEDDED_WIND_GENERATION' AS embedded_wind_generation_text,
        record ->> '$.EMBEDDED_SOLAR_GENERATION' AS embedded_solar_generation_text,
        record ->> '$.IFA_FLOW' AS ifa_flow_text,
        record ->> '$.IFA2_FLOW' AS ifa2_flow_text,
        record ->> '$.ELECLINK_FLOW' AS eleclink_flow_text,
        record ->> '$.NSL_FLOW' AS nsl_flow_text,
        record ->> '$.VIKING_FLOW' AS viking_flow_text,
        record ->> '$.BRITNED_FLOW' AS britned_flow_text,
        record ->> '$.NEMO_FLOW' AS nemo_flow_text,
        record ->> '$.MOYLE_FLOW' AS moyle_flow_text,
        record ->> '$.EAST_WEST_FLOW' AS east_west_flow_text,
        record ->> '$.GREENLINK_FLOW' AS greenlink_flow_text,
        record ->> '$.SCOTTISH_TRANSFER' AS scottish_transfer_text
    FROM snapshot_records
    WHERE source_name = 'neso' AND endpoint = 'demand'
)
SELECT
    id, ingested_at,
    read_portal_date(local_date_text) AS local_date,
    read_integer(local_period_text) AS local_period,
    forecast_actual_indicator_text AS forecast_actual_indicator,
    read_number(national_demand_text) AS national_demand,
    read_number(transmission_system_demand_text) AS transmission_system_demand,
    read_number(england_wales_demand_text) AS england_wales_demand,
    read_number(embedded_wind_generation_text) AS embedded_wind_generation,
    read_number(embedded_solar_generation_text) AS embedded_solar_generation,
    read_number(ifa_flow_text) AS ifa_flow,
    read_number(ifa2_flow_text) AS ifa2_flow,
    read_number(eleclink_flow_text) AS eleclink_flow,
    read_number(nsl_flow_text) AS nsl_flow,
    read_number(viking_flow_text) AS viking_flow,
    read_number(britned_flow_text) AS britned_flow,
    read_number(nemo_flow_text) AS nemo_flow,
    read_number(moyle_flow_text) AS moyle_flow,
    read_number(east_west_flow_text) AS east_west_flow,
    read_number(greenlink_flow_text) AS greenlink_flow,
    read_number(scottish_transfer_text) AS scottish_transfer,
    (local_date IS NULL AND local_date_text IS NOT NULL)
        OR (local_period IS NULL AND local_period_text IS NOT NULL)
        OR (national_demand IS NULL AND national_demand_text IS NOT NULL)
        OR (transmission_system_demand IS NULL AND transmission_system_demand_text IS NOT NULL)
        OR (england_wales_demand IS NULL AND england_wales_demand_text IS NOT NULL)
        OR (embedded_wind_generation IS NULL AND embedded_wind_generation_text IS NOT NULL)
        OR (embedded_solar_generation IS NULL AND embedded_solar_generation_text IS NOT NULL)
        OR (ifa_flow IS NULL AND ifa_flow_text IS NOT NULL)
        OR (ifa2_flow IS NULL AND ifa2_flow_text IS NOT NULL)
        OR (eleclink_flow IS NULL AND eleclink_flow_text IS NOT NULL)
        OR (nsl_flow IS NULL AND nsl_flow_text IS NOT NULL)
        OR (viking_flow IS NULL AND viking_flow_text IS NOT NULL)
        OR (britned_flow IS NULL AND britned_flow_text IS NOT NULL)
        OR (nemo_flow IS NULL AND nemo_flow_text IS NOT NULL)
        OR (moyle_flow IS NULL AND moyle_flow_text IS NOT NULL)
        OR (east_west_flow IS NULL AND east_west_flow_text IS NOT NULL)
        OR (greenlink_flow IS NULL AND greenlink_flow_text IS NOT NULL)
        OR (scottish_transfer IS NULL AND scottish_transfer_text IS NOT NULL)
        AS rejected
FROM texts
