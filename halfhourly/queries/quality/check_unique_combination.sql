-- Values of a model's grain that several rows hold.
SELECT
    model, ingested_at, start_time, region_id, fuel, data_provider,
    IF(model = 'stg_elexon_demand_forecast', publish_time, NULL) AS publish_time,
    count(*) AS n_rows
FROM staged_rows
GROUP BY ALL
HAVING n_rows > 1
