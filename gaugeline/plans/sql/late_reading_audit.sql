WITH used AS (
    SELECT machine, received_at, epoch_ms(date_trunc('millisecond', timestamp)) AS sent
    FROM decoded_messages
    WHERE topic = 'topic-machine1' AND timestamp IS NOT NULL AND machine IS NOT NULL
), lags AS (
    SELECT machine, greatest(max(sent) OVER earlier - sent, 0) AS lag_ms
    FROM used
    WINDOW earlier AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT machine, count(*) AS readings, count(*) FILTER (lag_ms > 0) AS out_of_order,
    count(*) FILTER (lag_ms > 60000) AS over_one_minute, count(*) FILTER (lag_ms > 120000) AS over_two_minutes,
    max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY machine
