SELECT machine, measure, timestamp, value, received_at
FROM complete_readings
QUALIFY row_number() OVER (
    PARTITION BY machine, measure
    ORDER BY timestamp DESC, received_at DESC, topic_partition DESC, msg_offset DESC
) = 1
