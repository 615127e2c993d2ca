WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM words QUALIFY place + 7 <= n_words
), repeated_windows AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated_windows) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(content, '[0-9]')) AS n_digits,
           len(regexp_extract_all(content, '[A-Z]')) AS n_upper,
           len(regexp_extract_all(content, '[a-z]')) AS n_lower,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_echo_words
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT (
           base_failed
           OR n_symbols > 5 AND 10 * n_symbols > n_words
           OR n_upper > n_lower AND 4 * n_upper > word_chars
           OR 2 * n_digits > word_chars
           OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
           OR 3 * n_dup_lines > 2 * n_lines
           OR 2 * n_echo_words > n_words
       ) AS kept
FROM counts
