SELECT concat_ws(',',
        CASE WHEN event_time IS NOT NULL THEN 'event_time' END,
        CASE WHEN machine IS NOT NULL THEN 'machine' END,
        CASE WHEN temperature IS NOT NULL THEN 'temperature' END,
        CASE WHEN humidity IS NOT NULL THEN 'humidity' END,
        CASE WHEN pression IS NOT NULL THEN 'pression' END
    ) AS shape,
    count(*) AS documents, count(DISTINCT machine) AS machines,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM reading_documents
GROUP BY shape
