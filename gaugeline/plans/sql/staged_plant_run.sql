WITH stages(stage_no, stage, rows_in, rows_out) AS (
    SELECT 1, 'file_profile', count(*), (SELECT count(*) FROM running_telemetry_profile) FROM telemetry_lines
    UNION ALL SELECT 2, 'topic_ingest', count(*), (SELECT count(*) FROM main_topic_messages) FROM sensor_messages
    UNION ALL SELECT 3, 'batch_ingest', count(*), (SELECT count(*) FROM kept_process_readings) FROM process_sensors
    UNION ALL SELECT 4, 'transform', count(*), count(*) FROM shop_floor
)
SELECT * FROM stages
