SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, doc_id) AS position, * FROM reading_documents
