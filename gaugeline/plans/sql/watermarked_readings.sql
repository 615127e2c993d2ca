SELECT machine, date_trunc('second', timestamp) AS timestamp_update, value AS temperature
FROM decoded_messages
WHERE topic = 'topic-machine1'
