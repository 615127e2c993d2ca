WITH leads AS (
    SELECT machine, timestamp,
        epoch_ms(date_trunc('millisecond', timestamp)) - epoch_ms(date_trunc('millisecond', received_at)) AS lead_ms
    FROM decoded_messages
    WHERE machine IS NOT NULL AND timestamp IS NOT NULL
)
SELECT machine, count(*) AS messages, count(*) FILTER (lead_ms > 0) AS ahead,
    coalesce(max(lead_ms) FILTER (lead_ms > 0), 0) AS max_ahead_ms,
    count(*) FILTER (-lead_ms / 86400000 > 365) AS reset,
    count(*) FILTER (epoch_us(timestamp) % 1000000 = 0) AS whole_seconds
FROM leads
GROUP BY machine
