-- Every broker message with its payload decoded; a member is null unless it has the right JSON type.
WITH texts AS (
    SELECT * REPLACE (timezone('UTC', received_at) AS received_at), try(decode(payload)) AS text
    FROM sensor_messages
), objects AS (
    -- DuckDB's parser also takes NaN, Infinity and trailing commas, which are not JSON.
    SELECT *, CASE
        WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
         AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN text::JSON END AS object
    FROM texts
), members AS (
    SELECT *, object ->> 'ts' AS ts,
        object -> (CASE topic WHEN 'topic-machine2' THEN 'humd' WHEN 'topic-machine3' THEN 'pres' ELSE 'temp' END)
            AS number
    FROM objects
)
SELECT topic, topic_partition, msg_offset, received_at, payload,
    object IS NOT NULL AS well_formed,
    CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
          AND ts >= '0001'
         THEN try_cast(ts AS TIMESTAMP) END AS timestamp,
    CASE WHEN json_type(object, '$.machine_name') = 'VARCHAR' THEN object ->> 'machine_name' END AS machine,
    CASE topic WHEN 'topic-machine2' THEN 'humidity' WHEN 'topic-machine3' THEN 'pression' ELSE 'temperature' END
        AS measure,
    CASE WHEN json_type(number) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(number AS DOUBLE) END AS value
FROM members
