WITH moves AS (
    SELECT lag(data_type) OVER by_start AS previous_type, data_type AS type,
        start_second - lag(finish_second) OVER by_start AS wait
    FROM (SELECT DISTINCT * FROM floor_events)
    WHERE of_id != '' AND date_start IS NOT NULL AND data_type IS NOT NULL
    WINDOW by_start AS (PARTITION BY of_id ORDER BY date_start, record_id)
)
SELECT previous_type, type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_type) AS share, avg(wait) AS avg_wait_seconds
FROM moves
WHERE previous_type IS NOT NULL
GROUP BY previous_type, type
