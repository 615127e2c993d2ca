WITH tidied AS (
    SELECT nullif(record_id, '') AS record_id, nullif(of_id, '') AS of_id, line_id,
        nullif(line_label, '') AS line_label, nullif(shop_floor_type, '') AS shop_floor_type,
        date_start, date_finish, coalesce(data_quantity, 1) AS quantity, nullif(data_type, '') AS type,
        prod_status, start_second, finish_second
    FROM floor_events
)
SELECT * EXCLUDE (start_second, finish_second),
    lag(type) OVER by_quantity AS previous_type, lag(date_start) OVER by_quantity AS previous_date,
    finish_second - lag(start_second) OVER by_quantity AS diff_in_seconds
FROM tidied
WINDOW by_quantity AS (PARTITION BY of_id ORDER BY quantity, record_id NULLS FIRST)
