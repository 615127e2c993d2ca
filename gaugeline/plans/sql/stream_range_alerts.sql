WITH limits AS (
    SELECT machine_id, measure, min(value) AS min_value, max(value) AS max_value
    FROM finite_values
    GROUP BY machine_id, measure
), incoming AS (
    SELECT * FROM decoded_lines UNPIVOT (value FOR measure IN (volt, rotate, pressure, vibration))
)
SELECT file_name, line_no, measure, machine_id, datetime, value, min_value, max_value
FROM incoming JOIN limits USING (machine_id, measure)
WHERE isfinite(value) AND value NOT BETWEEN min_value AND max_value
