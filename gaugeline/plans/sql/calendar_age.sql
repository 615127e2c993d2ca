WITH parts AS (
    SELECT *, event_time::DATE AS taken_on, 12 * (2025 - year(event_time)) + 6 - month(event_time) AS whole,
        date_diff('second', event_time::DATE, event_time) / 86400 AS day_passed
    FROM timed_telemetry
)
SELECT datetime, machine_id, DATE '2025-06-30' AS as_of, (as_of - taken_on)::INT AS age_days,
    CASE WHEN day(taken_on) = 30 OR taken_on = last_day(taken_on) THEN whole
         ELSE round(whole + (30 - day(taken_on) - day_passed) / 31, 8) END AS age_months
FROM parts
