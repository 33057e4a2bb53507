-- Each month's imports and exports against its demand.
WITH trade AS (
    SELECT
        start_time,
        coalesce(sum(flow) FILTER (flow > 0), 0) AS imported,
        coalesce(sum(-flow) FILTER (flow < 0), 0) AS exported
    FROM settled_flows
    GROUP BY start_time
)
SELECT
    utc_month(start_time) AS month_start,
    count(*) AS n_periods,
    sum(imported)::DOUBLE * 0.5 AS import_mwh,
    sum(exported)::DOUBLE * 0.5 AS export_mwh,
    import_mwh - export_mwh AS net_import_mwh,
    sum(national_demand)::DOUBLE * 0.5 AS demand_mwh,
    demand_mwh - net_import_mwh AS domestic_mwh,
    import_mwh / nullif(sum(transmission_system_demand)::DOUBLE * 0.5, 0) AS gross_import_share,
    net_import_mwh / nullif(demand_mwh, 0) AS net_import_share
FROM settled_demand JOIN trade USING (start_time)
WHERE national_demand IS NOT NULL AND transmission_system_demand IS NOT NULL
GROUP BY month_start
