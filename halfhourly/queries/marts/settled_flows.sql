-- One row per settled half hour and interconnector.
SELECT start_time, link, flow
FROM settled_demand UNPIVOT INCLUDE NULLS (flow FOR link IN (
    ifa_flow, ifa2_flow, eleclink_flow, nsl_flow, viking_flow,
    britned_flow, nemo_flow, moyle_flow, east_west_flow,
    greenlink_flow
))
WHERE is_settled
