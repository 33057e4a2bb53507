-- The portal's best row per half hour, without placeholder zeros.
SELECT
    start_time, ingested_at, is_settled, forecast_actual_indicator,
    IF(is_settled, national_demand, NULL) AS national_demand,
    IF(is_settled, transmission_system_demand, NULL) AS transmission_system_demand,
    IF(is_settled, england_wales_demand, NULL) AS england_wales_demand,
    embedded_wind_generation,
    embedded_solar_generation,
    IF(is_settled, ifa_flow, NULL) AS ifa_flow,
    IF(is_settled, ifa2_flow, NULL) AS ifa2_flow,
    IF(is_settled, eleclink_flow, NULL) AS eleclink_flow,
    IF(is_settled, nsl_flow, NULL) AS nsl_flow,
    IF(is_settled, viking_flow, NULL) AS viking_flow,
    IF(is_settled, britned_flow, NULL) AS britned_flow,
    IF(is_settled, nemo_flow, NULL) AS nemo_flow,
    IF(is_settled, moyle_flow, NULL) AS moyle_flow,
    IF(is_settled, east_west_flow, NULL) AS east_west_flow,
    IF(is_settled, greenlink_flow, NULL) AS greenlink_flow,
    IF(is_settled, scottish_transfer, NULL) AS scottish_transfer
FROM (
    SELECT *, forecast_actual_indicator IS NULL OR forecast_actual_indicator = 'A' AS is_settled
    FROM stg_neso
    WHERE start_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY start_time
        ORDER BY
            is_settled DESC NULLS LAST,
            ingested_at DESC NULLS LAST,
            forecast_actual_indicator DESC NULLS LAST,
            national_demand DESC NULLS LAST,
            transmission_system_demand DESC NULLS LAST,
            england_wales_demand DESC NULLS LAST,
            embedded_wind_generation DESC NULLS LAST,
            embedded_solar_generation DESC NULLS LAST,
            ifa_flow DESC NULLS LAST,
            ifa2_flow DESC NULLS LAST,
            eleclink_flow DESC NULLS LAST,
            nsl_flow DESC NULLS LAST,
            viking_flow DESC NULLS LAST,
            britned_flow DESC NULLS LAST,
            nemo_flow DESC NULLS LAST,
            moyle_flow DESC NULLS LAST,
            east_west_flow DESC NULLS LAST,
            greenlink_flow DESC NULLS LAST,
            scottish_transfer DESC NULLS LAST
    )
)
