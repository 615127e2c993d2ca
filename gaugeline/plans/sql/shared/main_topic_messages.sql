-- The decoded messages of the temperature, humidity and pressure topics.
SELECT * FROM decoded_messages WHERE topic IN ('topic-machine1', 'topic-machine2', 'topic-machine3')
