WITH pairs(machine_id, pair, x, y) AS (
    SELECT machine_id, 'volt_rotate', volt, rotate FROM telemetry
    UNION ALL SELECT machine_id, 'volt_vibration', volt, vibration FROM telemetry
    UNION ALL SELECT machine_id, 'volt_pressure', volt, pressure FROM telemetry
    UNION ALL SELECT machine_id, 'rotate_vibration', rotate, vibration FROM telemetry
    UNION ALL SELECT machine_id, 'rotate_pressure', rotate, pressure FROM telemetry
    UNION ALL SELECT machine_id, 'pressure_vibration', pressure, vibration FROM telemetry
)
SELECT machine_id, pair, count(*) FILTER (used) AS readings,
    CASE WHEN count(DISTINCT x) FILTER (used) > 1 AND count(DISTINCT y) FILTER (used) > 1
         THEN corr(x, y) FILTER (used) END AS correlation
FROM (SELECT *, isfinite(x) AND isfinite(y) AS used FROM pairs)
WHERE machine_id IS NOT NULL
GROUP BY machine_id, pair
