SELECT *
FROM telemetry
WHERE datetime IS NOT NULL AND machine_id IS NOT NULL
    AND NOT isnan(volt) AND NOT isnan(rotate) AND NOT isnan(pressure) AND NOT isnan(vibration)
