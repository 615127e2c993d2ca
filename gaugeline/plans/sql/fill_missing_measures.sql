SELECT datetime, machine_id,
    CASE WHEN NOT isnan(volt) THEN volt ELSE 50 END AS volt,
    CASE WHEN NOT isnan(rotate) THEN rotate ELSE 50 END AS rotate,
    CASE WHEN NOT isnan(pressure) THEN pressure ELSE 50 END AS pressure,
    CASE WHEN NOT isnan(vibration) THEN vibration ELSE 50 END AS vibration
FROM telemetry
