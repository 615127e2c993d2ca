SELECT min(doc_id) AS doc_id, event_time, machine, temperature, humidity, pression, count(*) AS copies
FROM reading_documents
GROUP BY event_time, machine, temperature, humidity, pression
