-- The two publishers' national demand compared by day.
SELECT
    utc_date(start_time) AS settlement_date,
    count(elexon - neso) AS n_both,
    count(elexon) - n_both AS n_elexon_only,
    count(neso) - n_both AS n_neso_only,
    avg(elexon - neso) AS mean_difference,
    max(abs(elexon - neso))::DECIMAL(18, 6) AS max_abs_difference
FROM (SELECT start_time, national_demand AS elexon FROM latest_demand_outturn)
FULL JOIN (SELECT start_time, national_demand AS neso FROM settled_demand) USING (start_time)
WHERE coalesce(elexon, neso) IS NOT NULL
GROUP BY settlement_date
