-- Staged times that the calendar lacks.
SELECT
    model, start_time,
    IF(epoch_us(start_time) % 1_800_000_000 = 0, 'outside_calendar', 'off_half_hour') AS reason,
    count(*) AS n_rows
FROM staged_rows ANTI JOIN settlement_spine USING (start_time)
WHERE start_time IS NOT NULL
GROUP BY ALL
