WITH volts AS (
    SELECT volt AS value FROM telemetry WHERE isfinite(volt)
), temperatures AS (
    SELECT t_data_1_1 AS value FROM process_sensors WHERE t_data_1_1 IS NOT NULL
), results(rule, sensor, checked, hits) AS (
    SELECT 'volt_in_range', 'volt', count(*), count(*) FILTER (value BETWEEN 22 AND 24) FROM volts
    UNION ALL SELECT 'volt_on', 'volt', count(*), count(*) FILTER (value > 30) FROM volts
    UNION ALL SELECT 'volt_high', 'volt', count(*), count(*) FILTER (value > 200) FROM volts
    UNION ALL SELECT 'temp_negative', 't_data_1_1', count(*), count(*) FILTER (value < 0) FROM temperatures
    UNION ALL SELECT 'temp_in_range', 't_data_1_1', count(*), count(*) FILTER (value BETWEEN 220 AND 282)
        FROM temperatures
    UNION ALL SELECT 'temp_high', 't_data_1_1', count(*), count(*) FILTER (value > 250) FROM temperatures
)
SELECT * FROM results
