SELECT machine, date_trunc('second', timestamp) AS timestamp, avg(value) AS avg_temperature
FROM decoded_messages
WHERE topic = 'topic-machine1'
GROUP BY 1, 2
