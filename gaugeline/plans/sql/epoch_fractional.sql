WITH parsed AS (
    SELECT id,
        CASE WHEN regexp_full_match(input_timestamp, '\d\d-[A-Za-z]{3}-\d{4} \d\d:\d\d:[0-5]\d\.\d{3} [A-Z]{3}')
              AND input_timestamp[8:11] != '0000'
             THEN try_strptime(input_timestamp[:24], '%d-%b-%Y %H:%M:%S.%g') END AS local_time,
        CASE input_timestamp[26:]
            WHEN 'UTC' THEN 0 WHEN 'GMT' THEN 0 WHEN 'CET' THEN 1 WHEN 'JST' THEN 9 WHEN 'EST' THEN -5
        END AS hours_ahead
    FROM clock_texts
)
SELECT id, epoch_ms(local_time) - hours_ahead * 3600000 AS epoch_millis, epoch_millis / 1000 AS epoch_fractional
FROM parsed
