-- One row per finite measure of each telemetry row that names a machine.
SELECT machine_id, datetime, measure, value
FROM telemetry UNPIVOT (value FOR measure IN (volt, rotate, pressure, vibration))
WHERE machine_id IS NOT NULL AND isfinite(value)
