SELECT timestamp, machine, value AS temperature
FROM decoded_messages
WHERE topic IN ('machine1', 'topic-1')
