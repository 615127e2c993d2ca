WITH readings AS (
    SELECT machine_id, volt, rotate, pressure, vibration FROM telemetry
    UNION ALL SELECT machine_id, volt, rotate, pressure, vibration FROM decoded_lines
)
SELECT machine_id, measure, count(*) AS readings, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, max(value) AS max_value
FROM readings UNPIVOT (value FOR measure IN (volt, rotate, pressure, vibration))
WHERE machine_id != '' AND isfinite(value)
GROUP BY machine_id, measure
