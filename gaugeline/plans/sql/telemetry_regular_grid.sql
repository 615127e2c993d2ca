WITH points AS (
    SELECT machine_id, measure, epoch(event_time)::BIGINT AS second, avg(value) AS value
    FROM timed_telemetry UNPIVOT (value FOR measure IN (volt, rotate, pressure, vibration))
    WHERE machine_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), nearby AS (
    SELECT DISTINCT machine_id, measure, 900 * unnest(range(second // 900 - 1, second // 900 + 9)) AS second FROM points
), estimates AS (
    SELECT nearby.*, earlier.value + coalesce(
        (later.value - earlier.value) * (nearby.second - earlier.second) / nullif(later.second - earlier.second, 0), 0
    ) AS value
    FROM nearby
    ASOF JOIN points AS earlier
        ON nearby.machine_id = earlier.machine_id AND nearby.measure = earlier.measure AND nearby.second >= earlier.second
    ASOF JOIN points AS later
        ON nearby.machine_id = later.machine_id AND nearby.measure = later.measure AND nearby.second <= later.second
    WHERE later.second - earlier.second <= 7200
)
SELECT machine_id, make_timestamp(second * 1000000) AS grid_time,
    max(value) FILTER (measure = 'volt') AS volt, max(value) FILTER (measure = 'rotate') AS rotate,
    max(value) FILTER (measure = 'pressure') AS pressure, max(value) FILTER (measure = 'vibration') AS vibration
FROM estimates
GROUP BY ALL
