SELECT machine, measure, count(*) AS readings,
    avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM main_topic_messages
WHERE machine IS NOT NULL AND value IS NOT NULL
GROUP BY machine, measure
