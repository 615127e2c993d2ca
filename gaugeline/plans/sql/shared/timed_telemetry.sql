-- The telemetry with its time read; event_time is null unless datetime is valid.
SELECT *,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND datetime >= '0001'
         THEN try_cast(datetime AS TIMESTAMP) END AS event_time
FROM telemetry
