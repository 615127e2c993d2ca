SELECT machine, date_trunc('minute', timestamp) AS window_start, count(*) AS readings,
    avg(value) FILTER (measure = 'temperature') AS avg_temperature,
    avg(value) FILTER (measure = 'humidity') AS avg_humidity,
    avg(value) FILTER (measure = 'pression') AS avg_pression
FROM complete_readings
GROUP BY machine, window_start
