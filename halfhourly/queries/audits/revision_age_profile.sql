-- Imbalance revisions by their age in London days.
WITH ages AS (
    SELECT
        (london_date(own.valid_from) - london_date(own.start_time))::INTEGER AS age_days,
        count(*) AS n_revisions,
        avg(abs(own.system_buy_price - previous.system_buy_price)) AS mean_abs_change
    FROM imbalance_revision_history AS own
    JOIN imbalance_revision_history AS previous
        ON previous.start_time = own.start_time AND previous.revision = own.revision - 1
    GROUP BY ALL
)
SELECT
    age_days,
    CASE WHEN age_days <= 7 THEN 'interim' WHEN age_days <= 35 THEN 'initial' ELSE 'beyond' END
        AS sweep,
    n_revisions,
    mean_abs_change,
    sum(n_revisions) OVER (ORDER BY age_days) / sum(n_revisions) OVER () AS cumulative_share
FROM ages
