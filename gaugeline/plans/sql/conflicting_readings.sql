SELECT machine_id, event_time, count(*) AS readings,
    count(DISTINCT (volt, rotate, pressure, vibration)) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [volt]) > 1 THEN 'volt' END,
        CASE WHEN count(DISTINCT [rotate]) > 1 THEN 'rotate' END,
        CASE WHEN count(DISTINCT [pressure]) > 1 THEN 'pressure' END,
        CASE WHEN count(DISTINCT [vibration]) > 1 THEN 'vibration' END
    ) AS measures
FROM timed_telemetry
WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY machine_id, event_time
HAVING versions > 1
