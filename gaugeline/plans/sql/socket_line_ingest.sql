SELECT unnest(regexp_extract_all(payload || chr(10), '([^\r\n]*)(\r\n|\r|\n)', 1)) AS value
FROM csv_messages
