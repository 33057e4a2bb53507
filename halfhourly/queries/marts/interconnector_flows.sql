-- Imports and exports by month and interconnector.
SELECT
    *, import_mwh / nullif(sum(import_mwh) OVER (PARTITION BY month_start), 0) AS share_of_imports
FROM (
    SELECT
        utc_month(start_time) AS month_start,
        link,
        count(flow) AS n_reported,
        count(*) FILTER (flow > 0) AS n_importing,
        coalesce(sum(flow) FILTER (flow > 0), 0)::DOUBLE * 0.5 AS import_mwh,
        coalesce(sum(-flow) FILTER (flow < 0), 0)::DOUBLE * 0.5 AS export_mwh
    FROM settled_flows
    GROUP BY ALL
)
