SELECT (row_number() OVER (ORDER BY stamp, doc_id))::INT AS position, * EXCLUDE (doc_id),
    'http://127.0.0.1:5000/api/' || public_id AS url
FROM service_documents
WHERE stamp > 20250301060000 AND stamp < 20250301180000
QUALIFY position <= 10
