WITH used AS (
    SELECT * FROM timed_telemetry WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
), periods AS (
    SELECT 'machine_hour' AS level, date_trunc('hour', event_time) AS period_start, * FROM used
    UNION ALL SELECT 'machine_day', date_trunc('day', event_time), * FROM used
    UNION ALL SELECT 'fleet_day', date_trunc('day', event_time), * REPLACE (NULL AS machine_id) FROM used
)
SELECT level, machine_id, period_start, count(*) AS readings,
    avg(volt) FILTER (isfinite(volt)) AS avg_volt,
    avg(rotate) FILTER (isfinite(rotate)) AS avg_rotate,
    avg(pressure) FILTER (isfinite(pressure)) AS avg_pressure,
    avg(vibration) FILTER (isfinite(vibration)) AS avg_vibration
FROM periods
GROUP BY level, machine_id, period_start
