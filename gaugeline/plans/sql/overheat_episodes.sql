WITH points AS (
    SELECT unit_id, date_time, max(t_data_1_1) AS value
    FROM kept_process_readings
    WHERE unit_id IS NOT NULL AND date_time IS NOT NULL AND t_data_1_1 IS NOT NULL
    GROUP BY unit_id, date_time
), marked AS (
    SELECT *, lag(value) OVER unit <= 250 OR date_time > lag(date_time) OVER unit + INTERVAL 60 SECOND AS opens
    FROM points
    WINDOW unit AS (PARTITION BY unit_id ORDER BY date_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY unit_id ORDER BY date_time) AS episode FROM marked
)
SELECT unit_id, min(date_time) AS episode_start, max(date_time) AS episode_end, count(*) AS points,
    max(value) AS peak, count(*) FILTER (value > 282) AS beyond_range
FROM numbered
WHERE value > 250
GROUP BY unit_id, episode
