WITH points AS (
    SELECT machine_id, measure, event_time,
        CASE WHEN count(DISTINCT reading) FILTER (isfinite(reading)) = 1
             THEN min(reading) FILTER (isfinite(reading)) END AS value
    FROM timed_telemetry UNPIVOT INCLUDE NULLS (reading FOR measure IN (volt, rotate, pressure, vibration))
    WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY machine_id, measure, event_time
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id, measure ORDER BY event_time)
        - row_number() OVER (PARTITION BY machine_id, measure, value ORDER BY event_time) AS island
    FROM points
)
SELECT machine_id, measure, min(event_time) AS stuck_from, max(event_time) AS stuck_until, count(*) AS times, value
FROM islands
WHERE value IS NOT NULL
GROUP BY machine_id, measure, value, island
HAVING count(*) >= 5
