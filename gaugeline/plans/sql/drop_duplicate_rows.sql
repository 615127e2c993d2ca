SELECT DISTINCT * FROM telemetry
