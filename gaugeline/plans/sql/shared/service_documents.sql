-- The read service's documents with their times in UTC.
SELECT * REPLACE (timezone('UTC', update_time) AS update_time) FROM iot_documents
