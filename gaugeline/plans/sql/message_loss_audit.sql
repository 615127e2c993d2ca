WITH sendings AS (
    SELECT machine, count(*) AS copies,
        counter - lag(counter) OVER (PARTITION BY machine ORDER BY timestamp, counter) AS step
    FROM decoded_csv_messages
    WHERE counter IS NOT NULL AND timestamp IS NOT NULL AND machine IS NOT NULL
    GROUP BY machine, timestamp, counter
)
SELECT machine, sum(copies)::BIGINT AS received, sum(copies - 1)::BIGINT AS resent,
    coalesce(sum(step - 1) FILTER (step > 0), 0)::BIGINT AS lost, count(*) FILTER (step <= 0) AS restarts
FROM sendings
GROUP BY machine
