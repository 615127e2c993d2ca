SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM telemetry)) AS distinct_rows
FROM telemetry
