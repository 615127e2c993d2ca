WITH reports AS (
    SELECT machine, strftime(timestamp, '%Y%m%d%H%M00')::BIGINT AS stamp, avg(value) AS mean
    FROM complete_readings WHERE measure = 'temperature' GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY stamp DESC, machine NULLS FIRST, doc_id) AS position, (position + 9) // 10 AS page,
    public_id, stamp, machine, coalesce(mean, temperature) AS temperature, humidity, pression, update_time
FROM service_documents FULL JOIN reports USING (machine, stamp)
WHERE stamp > 20250307060000 AND stamp < 20250309180000
