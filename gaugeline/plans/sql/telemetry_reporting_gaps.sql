SELECT machine_id, lag(event_time) OVER (PARTITION BY machine_id ORDER BY event_time) AS gap_start,
    event_time AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM timed_telemetry
WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY gap_seconds > 7200
