SELECT machine_id, event_time, count(*) OVER span AS readings,
    avg(vibration) OVER span AS avg_vibration, max(vibration) OVER span AS max_vibration
FROM timed_telemetry
WHERE machine_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(vibration)
WINDOW span AS (PARTITION BY machine_id ORDER BY event_time RANGE INTERVAL 7199 SECOND PRECEDING)
QUALIFY row_number() OVER (PARTITION BY machine_id, event_time) = 1
