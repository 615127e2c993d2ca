SELECT of_id, count(*) AS events, sum(coalesce(data_quantity, 1))::BIGINT AS total_quantity,
    count(DISTINCT line_id) AS lines, min(date_start) AS first_start, max(date_finish) AS last_finish,
    max(finish_second) - min(start_second) AS lead_seconds,
    last(data_type ORDER BY date_start NULLS FIRST, record_id) AS last_type
FROM (SELECT DISTINCT * FROM floor_events)
WHERE of_id != ''
GROUP BY of_id
