WITH judged AS (
    SELECT file_name, CASE
        WHEN line_text = '' THEN 'empty'
        WHEN len(fields) != 6 THEN 'width'
        WHEN list_count(fields[3:6]) != list_count(numbers[3:6]) THEN 'measure'
        WHEN machine_id IS NULL OR event_time IS NULL THEN 'key'
        ELSE 'good'
    END AS outcome
    FROM decoded_lines
)
SELECT file_name, count(*) AS lines, count(*) FILTER (outcome = 'empty') AS empty_lines,
    count(*) FILTER (outcome = 'width') AS wrong_width, count(*) FILTER (outcome = 'measure') AS bad_measure,
    count(*) FILTER (outcome = 'key') AS bad_key, count(*) FILTER (outcome = 'good') AS good_lines
FROM judged
GROUP BY file_name
