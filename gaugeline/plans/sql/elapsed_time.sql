SELECT id,
    CASE WHEN regexp_full_match(input_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
          AND input_timestamp >= '0001'
         THEN try_cast(input_timestamp AS TIMESTAMP) END AS from_timestamp,
    TIMESTAMP '2025-06-30 12:00:00' AS end_timestamp,
    date_diff('second', date_trunc('second', from_timestamp), end_timestamp) AS diff_in_seconds,
    round(diff_in_seconds / 60)::BIGINT AS diff_in_minutes
FROM clock_texts
