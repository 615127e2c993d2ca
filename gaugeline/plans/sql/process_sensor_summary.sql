WITH readings AS (
    SELECT COLUMNS(* EXCLUDE (date_time, unit_id))::DOUBLE FROM kept_process_readings
    -- A row of nulls, so that every sensor is listed even if there are no readings.
    UNION ALL BY NAME SELECT NULL::DOUBLE AS moisture
)
SELECT sensor, count(value) AS readings, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, max(value) AS max_value
FROM readings UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS(*)))
GROUP BY sensor
