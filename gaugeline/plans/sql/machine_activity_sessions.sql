WITH marked AS (
    SELECT machine, timestamp,
        timestamp > lag(timestamp) OVER (PARTITION BY machine ORDER BY timestamp) + INTERVAL 60 SECOND AS opens
    FROM main_topic_messages
    WHERE machine IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY machine ORDER BY timestamp) AS session FROM marked
)
SELECT machine, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS messages
FROM numbered
GROUP BY machine, session
