SELECT machine_id, datetime, measure, value,
    (value - avg(value) OVER own) / stddev_samp(value) OVER own AS z_score
FROM finite_values
WINDOW own AS (PARTITION BY machine_id, measure)
QUALIFY min(value) OVER own < max(value) OVER own AND abs(z_score) > 3
