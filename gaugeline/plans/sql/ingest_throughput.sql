SELECT topic, date_trunc('minute', timezone('UTC', received_at)) AS window_start, count(*) AS messages,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
    messages / 60 AS messages_per_second, payload_bytes / 60 / 1048576 AS mib_per_second
FROM sensor_messages
GROUP BY topic, window_start
