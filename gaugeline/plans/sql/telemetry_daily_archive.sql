SELECT nullif(datetime, '') AS datetime, nullif(machine_id, '') AS machine_id,
    volt, rotate, pressure, vibration, event_time::DATE AS date
FROM timed_telemetry
