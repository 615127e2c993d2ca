WITH used AS (
    SELECT *, date_trunc('minute', timestamp) AS window_start, floor(epoch(received_at) / 43200) AS delivery
    FROM complete_readings
    WHERE topic = 'topic-machine1'
), closings AS (
    SELECT delivery,
        max(max(timestamp)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 2 MINUTE AS closed_before,
        max(max(timestamp)) OVER () - INTERVAL 2 MINUTE AS closed_at_last
    FROM used
    GROUP BY delivery
)
SELECT machine, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS readings, avg(value) AS avg_temperature
FROM used JOIN closings USING (delivery)
WHERE (closed_before IS NULL OR window_end > closed_before) AND window_end <= closed_at_last
GROUP BY machine, window_start
