SELECT * FROM service_documents
