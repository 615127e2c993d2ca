-- The process readings whose watched probe is not negative, with their times in UTC.
SELECT * REPLACE (timezone('UTC', date_time) AS date_time)
FROM process_sensors
WHERE coalesce(t_data_1_1, 0) >= 0
