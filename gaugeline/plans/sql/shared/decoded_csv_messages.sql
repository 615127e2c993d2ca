-- Every comma-separated message with its fields read.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || payload, ',((?:[^,"]|"[^"]*"?)*)', 1),
        lambda field: nullif(regexp_replace(field, '(?s)^"(.*)"$', '\1'), '')
    ) AS fields
    FROM csv_messages
), measured AS (
    SELECT *, list_transform(fields, lambda field:
        CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
             THEN try_cast(field AS DOUBLE) END
    ) AS numbers
    FROM split
)
SELECT topic_partition, msg_offset,
    CASE WHEN regexp_full_match(fields[1], '\d{1,18}') THEN try_cast(fields[1] AS BIGINT) END AS counter,
    CASE WHEN regexp_full_match(fields[2], '\d{1,10}(\.\d{1,6})?')
         THEN make_timestamp((try_cast(fields[2] AS DECIMAL(28, 6)) * 1000000)::BIGINT) END AS timestamp,
    fields[3] AS machine, numbers[4] AS temperature, numbers[5] AS humidity, numbers[6] AS pression
FROM measured
