SELECT record_id, of_id, date_start, data_quantity,
    CASE WHEN row_number() OVER (PARTITION BY of_id ORDER BY date_start, record_id) > 1
         THEN coalesce(sum(data_quantity) OVER aged, 0)::DOUBLE END AS aged_sum
FROM floor_events
WHERE date_start IS NOT NULL AND data_quantity IS NOT NULL
WINDOW aged AS (PARTITION BY of_id ORDER BY start_second RANGE BETWEEN UNBOUNDED PRECEDING AND 7200 PRECEDING)
