WITH parsed AS (
    SELECT id, coalesce(
        CASE WHEN regexp_full_match(input_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
              AND input_timestamp >= '0001'
             THEN try_cast(input_timestamp AS TIMESTAMP) END,
        CASE WHEN regexp_full_match(input_timestamp, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
              AND input_timestamp[7:10] != '0000'
             THEN try_strptime(upper(input_timestamp), '%m/%d/%Y %I:%M:%S %p') END
    ) AS moment
    FROM clock_texts
)
SELECT id, epoch(date_trunc('second', moment))::BIGINT AS epoch_seconds, date_trunc('second', moment) AS whole_second
FROM parsed
