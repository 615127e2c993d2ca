SELECT *, t_data_1_1 BETWEEN 220 AND 282 AS in_range, CASE WHEN t_data_1_1 > 250 THEN 1 ELSE 0 END AS above_limit
FROM kept_process_readings
