SELECT 'raw' AS tier, doc_id, machine, event_time, 1::BIGINT AS documents, temperature, humidity, pression
FROM reading_documents
WHERE event_time IS NULL OR event_time >= TIMESTAMP '2025-03-03'
UNION ALL
SELECT 'hourly', NULL, machine, date_trunc('hour', event_time) AS hour, count(*),
    avg(temperature) FILTER (isfinite(temperature)), avg(humidity) FILTER (isfinite(humidity)),
    avg(pression) FILTER (isfinite(pression))
FROM reading_documents
WHERE event_time < TIMESTAMP '2025-03-03'
GROUP BY machine, hour
