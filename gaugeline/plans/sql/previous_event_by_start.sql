SELECT record_id, of_id, date_start, date_finish, data_type AS type,
    lag(data_type) OVER by_start AS previous_type, lag(date_start) OVER by_start AS previous_date,
    finish_second - lag(start_second) OVER by_start AS diff_in_seconds
FROM floor_events
WINDOW by_start AS (PARTITION BY of_id ORDER BY date_start NULLS FIRST, record_id)
