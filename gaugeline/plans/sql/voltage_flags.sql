SELECT datetime, machine_id, volt, volt BETWEEN 22 AND 24 AS in_range,
    CASE WHEN volt > 30 THEN 1 ELSE 0 END AS above_limit
FROM telemetry
