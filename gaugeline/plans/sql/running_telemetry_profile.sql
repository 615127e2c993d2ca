WITH profiles AS (
    SELECT machine_id,
        avg(volt) AS avg_volt, min(volt) AS min_volt, max(volt) AS max_volt,
        avg(rotate) AS avg_rotate, min(rotate) AS min_rotate, max(rotate) AS max_rotate,
        avg(pressure) AS avg_pressure, min(pressure) AS min_pressure, max(pressure) AS max_pressure,
        avg(vibration) AS avg_vibration, min(vibration) AS min_vibration, max(vibration) AS max_vibration,
        CASE WHEN count(DISTINCT volt) FILTER (rotate IS NOT NULL) > 1
              AND count(DISTINCT rotate) FILTER (volt IS NOT NULL) > 1
             THEN corr(volt, rotate) END AS corr_volt_rotate,
        CASE WHEN count(DISTINCT volt) FILTER (vibration IS NOT NULL) > 1
              AND count(DISTINCT vibration) FILTER (volt IS NOT NULL) > 1
             THEN corr(volt, vibration) END AS corr_volt_vibration,
        CASE WHEN count(DISTINCT volt) FILTER (pressure IS NOT NULL) > 1
              AND count(DISTINCT pressure) FILTER (volt IS NOT NULL) > 1
             THEN corr(volt, pressure) END AS corr_volt_pressure,
        CASE WHEN count(DISTINCT rotate) FILTER (vibration IS NOT NULL) > 1
              AND count(DISTINCT vibration) FILTER (rotate IS NOT NULL) > 1
             THEN corr(rotate, vibration) END AS corr_rotate_vibration,
        CASE WHEN count(DISTINCT rotate) FILTER (pressure IS NOT NULL) > 1
              AND count(DISTINCT pressure) FILTER (rotate IS NOT NULL) > 1
             THEN corr(rotate, pressure) END AS corr_rotate_pressure,
        CASE WHEN count(DISTINCT pressure) FILTER (vibration IS NOT NULL) > 1
              AND count(DISTINCT vibration) FILTER (pressure IS NOT NULL) > 1
             THEN corr(pressure, vibration) END AS corr_pressure_vibration
    FROM decoded_lines
    WHERE machine_id IS NOT NULL
    GROUP BY machine_id
)
SELECT * FROM profiles WHERE NOT isnan(COLUMNS(* EXCLUDE (machine_id)))
