-- The stored readings with their times in UTC.
SELECT * REPLACE (timezone('UTC', event_time) AS event_time) FROM stored_readings
