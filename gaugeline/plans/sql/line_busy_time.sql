WITH spans AS (
    SELECT line_id, date_trunc('millisecond', date_start) AS start, date_trunc('millisecond', date_finish) AS finish
    FROM floor_events
    WHERE prod_status AND line_id IS NOT NULL AND finish > start
), days AS (
    SELECT *, unnest(generate_series(start::DATE::TIMESTAMP, finish, INTERVAL 1 DAY)) AS midnight FROM spans
), edges AS (
    SELECT line_id, midnight, greatest(start, midnight) AS moment, 1 AS change FROM days
    UNION ALL SELECT line_id, midnight, least(finish, midnight + INTERVAL 1 DAY), -1 FROM days
), stretches AS (
    SELECT line_id, midnight, sum(sum(change)) OVER line_day AS running,
        lead(epoch_ms(moment)) OVER line_day - epoch_ms(moment) AS length_ms
    FROM edges
    GROUP BY line_id, midnight, moment
    WINDOW line_day AS (PARTITION BY line_id, midnight ORDER BY moment)
)
SELECT line_id, midnight::DATE AS date, sum(length_ms)::BIGINT AS busy_ms, busy_ms / 86400000 AS utilisation
FROM stretches
WHERE running > 0
GROUP BY line_id, midnight
