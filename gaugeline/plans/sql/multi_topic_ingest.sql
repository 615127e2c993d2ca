SELECT topic, topic_partition, msg_offset, timestamp, machine,
    CASE WHEN measure = 'temperature' THEN value END AS temperature,
    CASE WHEN measure = 'humidity' THEN value END AS humidity,
    CASE WHEN measure = 'pression' THEN value END AS pression
FROM main_topic_messages
