SELECT doc_id, event_time, date_trunc('millisecond', event_time) AS event_time_ms FROM reading_documents
