WITH versions AS (
    SELECT *, 0 AS step FROM service_documents
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id) REPLACE (timezone('UTC', update_time) AS update_time),
        row_number() OVER (ORDER BY iot_updates.update_time NULLS FIRST, update_id) AS step
    FROM iot_updates
    WHERE doc_id IS NOT NULL
)
-- arg_max skips the rows in which its first argument is null.
SELECT doc_id, arg_max(COLUMNS(* EXCLUDE (doc_id, step)), step)
FROM versions
GROUP BY doc_id
