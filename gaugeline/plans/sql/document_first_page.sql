SELECT (row_number() OVER (ORDER BY doc_id))::INT AS position, * EXCLUDE (doc_id, update_time),
    'http://127.0.0.1:5000/api/' || public_id AS url
FROM service_documents
QUALIFY position <= 10
