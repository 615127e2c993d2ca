SELECT DISTINCT event_time::DATE AS date, event_time, machine_id, volt, rotate, pressure, vibration,
    (volt > 200)::INT AS high_volt
FROM timed_telemetry
WHERE event_time IS NOT NULL AND machine_id != ''
    AND isfinite(volt) AND volt >= 0
    AND isfinite(rotate) AND rotate >= 0
    AND isfinite(pressure) AND pressure >= 0
    AND isfinite(vibration) AND vibration >= 0
