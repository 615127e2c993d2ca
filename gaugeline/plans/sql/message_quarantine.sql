SELECT topic, topic_partition, msg_offset,
    CASE
        WHEN topic NOT IN ('topic-machine1', 'topic-machine2', 'topic-machine3', 'machine1', 'topic-1')
            THEN 'unknown_topic'
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN NOT well_formed THEN 'junk'
        WHEN timestamp IS NULL THEN 'bad_time'
        WHEN coalesce(machine, '') = '' THEN 'no_machine'
        WHEN value IS NULL THEN 'no_measure'
    END AS reason,
    payload
FROM decoded_messages
WHERE reason IS NOT NULL
