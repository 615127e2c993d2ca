WITH archived AS (
    SELECT DISTINCT event_time, nullif(machine_id, ''), volt, rotate, pressure, vibration FROM timed_telemetry
), added AS (
    SELECT event_time, machine_id, volt, rotate, pressure, vibration FROM decoded_lines
    EXCEPT SELECT * FROM archived
)
SELECT event_time::DATE AS date, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after
FROM (SELECT event_time, false AS is_new FROM archived UNION ALL SELECT event_time, true FROM added)
WHERE event_time IS NOT NULL
GROUP BY date
