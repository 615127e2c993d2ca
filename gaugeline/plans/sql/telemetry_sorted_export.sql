SELECT row_number() OVER (
        ORDER BY machine_id NULLS FIRST, datetime NULLS FIRST,
            volt NULLS FIRST, rotate NULLS FIRST, pressure NULLS FIRST, vibration NULLS FIRST
    ) AS position, *
FROM telemetry
