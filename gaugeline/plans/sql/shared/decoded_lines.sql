-- Every dropped line with its fields read.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1),
        lambda field: nullif(regexp_replace(field, '(?s)^"(.*)"$', '\1'), '')
    ) AS fields
    FROM telemetry_lines
), measured AS (
    SELECT *, list_transform(fields, lambda field:
        CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
             THEN try_cast(field AS DOUBLE) END
    ) AS numbers
    FROM split
)
SELECT file_name, line_no, timezone('UTC', landed_at) AS landed_at, line_text, fields, numbers,
    fields[1] AS datetime, fields[2] AS machine_id,
    numbers[3] AS volt, numbers[4] AS rotate, numbers[5] AS pressure, numbers[6] AS vibration,
    CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND fields[1] >= '0001'
         THEN try_cast(fields[1] AS TIMESTAMP) END AS event_time
FROM measured
