-- The messages of the main topics that have a time, a machine and their own measure.
SELECT * FROM main_topic_messages WHERE timestamp IS NOT NULL AND machine IS NOT NULL AND value IS NOT NULL
