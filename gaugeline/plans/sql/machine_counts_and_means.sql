SELECT machine_id, count(*) AS readings, avg(volt) AS avg_volt, avg(vibration) AS avg_vibration
FROM telemetry
GROUP BY machine_id
