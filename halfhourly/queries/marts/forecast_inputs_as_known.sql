-- Each half hour's outcomes, beside what had been received an hour before it.
WITH targets AS (
    SELECT start_time, system_buy_price, national_demand, start_time - INTERVAL 1 HOUR AS cutoff
    FROM half_hour_fact
    WHERE system_buy_price IS NOT NULL OR national_demand IS NOT NULL
),
readings AS (
    SELECT
        model, start_time AS reading_start,
        coalesce(system_buy_price, national_demand, intensity_actual) AS reading,
        greatest(ingested_at, start_time + INTERVAL 30 MINUTE) AS usable_from,
        row_number() OVER (
            PARTITION BY model
            ORDER BY
                start_time, coalesce(created_datetime, publish_time) NULLS FIRST, ingested_at,
                intensity_index NULLS FIRST, intensity_forecast NULLS FIRST, reading,
                system_sell_price NULLS FIRST, net_imbalance_volume NULLS FIRST,
                transmission_system_demand NULLS FIRST
        ) AS place
    FROM staged_rows
    WHERE start_time IS NOT NULL AND reading IS NOT NULL AND model != 'stg_neso'
),
leaders AS (
    SELECT DISTINCT
        model, usable_from, max(place) OVER (PARTITION BY model ORDER BY usable_from) AS place
    FROM readings
),
asked AS (
    SELECT
        *, unnest(['stg_elexon_imbalance', 'stg_elexon_demand_outturn', 'stg_ci_national']) AS model
    FROM targets
),
known AS (
    SELECT start_time, asked.model, reading, reading_start
    FROM asked
    ASOF JOIN leaders ON asked.model = leaders.model AND cutoff >= leaders.usable_from
    JOIN readings ON readings.model = leaders.model AND readings.place = leaders.place
),
forecasts AS (
    SELECT start_time, national_demand_forecast AS demand_forecast
    FROM stg_elexon_demand_forecast
    WHERE ingested_at <= start_time - INTERVAL 1 HOUR
        AND publish_time IS NOT NULL AND national_demand_forecast IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY start_time
        ORDER BY publish_time DESC, ingested_at DESC, boundary DESC NULLS LAST, demand_forecast DESC
    )
)
SELECT
    t.start_time, system_buy_price, national_demand, demand_forecast,
    p.reading AS last_price, p.reading_start AS last_price_start,
    d.reading AS last_demand, d.reading_start AS last_demand_start,
    i.reading::INTEGER AS last_intensity, i.reading_start AS last_intensity_start
FROM targets AS t
LEFT JOIN forecasts USING (start_time)
LEFT JOIN known AS p ON p.start_time = t.start_time AND p.model = 'stg_elexon_imbalance'
LEFT JOIN known AS d ON d.start_time = t.start_time AND d.model = 'stg_elexon_demand_outturn'
LEFT JOIN known AS i ON i.start_time = t.start_time AND i.model = 'stg_ci_national'
