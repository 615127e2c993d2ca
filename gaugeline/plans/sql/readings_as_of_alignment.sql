WITH pairs AS (
    SELECT own.doc_id, own.machine, own.event_time, own.temperature,
        other.humidity, other.pression, other.event_time AS other_time, (other.event_time, other.doc_id) AS recency
    FROM reading_documents AS own
    JOIN reading_documents AS other
        ON own.machine = other.machine
        AND other.event_time BETWEEN own.event_time - INTERVAL 60 SECOND AND own.event_time
    WHERE isfinite(own.temperature)
)
SELECT doc_id, machine, event_time, temperature,
    arg_max(humidity, recency) FILTER (isfinite(humidity)) AS humidity,
    max(other_time) FILTER (isfinite(humidity)) AS humidity_time,
    arg_max(pression, recency) FILTER (isfinite(pression)) AS pression,
    max(other_time) FILTER (isfinite(pression)) AS pression_time
FROM pairs
GROUP BY doc_id, machine, event_time, temperature
