SELECT machine, minute AS timestamp, minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
    avg(value) AS avg_temperature
FROM (SELECT topic, machine, value, date_trunc('minute', timestamp) AS minute FROM decoded_messages)
WHERE topic = 'topic-machine1' AND minute IS NOT NULL
GROUP BY machine, minute
