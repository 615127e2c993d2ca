SELECT topic_partition, msg_offset, timestamp, machine, value AS temperature,
    epoch_ms(date_trunc('millisecond', received_at)) - epoch_ms(date_trunc('millisecond', timestamp)) AS ingestion_ms,
    date_diff('second', date_trunc('second', timestamp), date_trunc('second', received_at)) AS diff_in_seconds,
    diff_in_seconds / 60 AS diff_in_minutes
FROM decoded_messages
WHERE topic = 'topic-machine1'
