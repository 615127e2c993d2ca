SELECT topic, topic_partition, count(*) AS stored_rows, count(DISTINCT msg_offset) AS distinct_offsets,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(value) AS with_measure
FROM main_topic_messages
GROUP BY topic, topic_partition
