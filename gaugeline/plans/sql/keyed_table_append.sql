-- arg_max skips the rows in which its first argument is null.
SELECT machine, event_time, arg_max(temperature, doc_id) AS temperature,
    arg_max(humidity, doc_id) AS humidity, arg_max(pression, doc_id) AS pression
FROM reading_documents
WHERE machine != '' AND event_time IS NOT NULL
GROUP BY machine, event_time
