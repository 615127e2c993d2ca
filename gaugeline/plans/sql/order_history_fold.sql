WITH bookings AS (
    SELECT *, start_second <= max(start_second) OVER (PARTITION BY of_id) - 7200 AS aged
    FROM floor_events
    WHERE of_id != '' AND date_start IS NOT NULL AND data_quantity IS NOT NULL
)
SELECT of_id,
    list({'quantity': data_quantity, 'epoch_second': start_second} ORDER BY date_start, record_id) AS history,
    count(*) FILTER (aged) AS aged_entries,
    CASE WHEN count(*) > 1 THEN coalesce(sum(data_quantity) FILTER (aged), 0)::DOUBLE END AS aged_sum
FROM bookings
GROUP BY of_id
