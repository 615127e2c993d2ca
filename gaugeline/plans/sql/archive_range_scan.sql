SELECT event_time, machine_id, volt, rotate, pressure, vibration
FROM timed_telemetry
WHERE event_time > TIMESTAMP '2025-03-01 06:00:00' AND event_time < TIMESTAMP '2025-03-03 18:00:00'
