SELECT DISTINCT machine, measure, timestamp, value FROM complete_readings
