WITH deliveries AS (
    SELECT row_number() OVER (ORDER BY snapshot_date) - 1 AS batch_id, snapshot_date
    FROM (SELECT DISTINCT landed_at::DATE AS snapshot_date FROM decoded_lines)
)
SELECT batch_id, snapshot_date, machine_id, count(*) AS readings,
    avg(volt) FILTER (isfinite(volt)) AS avg_volt,
    avg(rotate) FILTER (isfinite(rotate)) AS avg_rotate,
    avg(pressure) FILTER (isfinite(pressure)) AS avg_pressure,
    avg(vibration) FILTER (isfinite(vibration)) AS avg_vibration
FROM deliveries JOIN decoded_lines ON landed_at::DATE <= snapshot_date
WHERE machine_id IS NOT NULL
GROUP BY batch_id, snapshot_date, machine_id
