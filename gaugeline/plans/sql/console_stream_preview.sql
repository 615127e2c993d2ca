SELECT topic, count(*) AS readings, avg(value) AS avg_value
FROM decoded_messages
WHERE topic IN ('topic-machine1', 'topic-machine2', 'topic-machine3', 'machine1', 'topic-1')
GROUP BY topic
