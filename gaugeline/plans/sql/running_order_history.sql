SELECT of_id, row_number() OVER so_far AS position, record_id,
    list(data_quantity) OVER so_far AS quantities, list(start_second) OVER so_far AS epoch_seconds
FROM floor_events
WHERE of_id != '' AND date_start IS NOT NULL AND data_quantity IS NOT NULL
WINDOW so_far AS (PARTITION BY of_id ORDER BY date_start, record_id ROWS UNBOUNDED PRECEDING)
