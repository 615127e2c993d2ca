WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS content
    FROM words QUALIFY place + 19 <= n_words
), later_windows AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later_windows
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
), tilings AS (
    -- A longer window is told by the 20-word windows that tile it.
    SELECT doc_id, list(hash(content) ORDER BY place) AS tiles FROM windows GROUP BY doc_id, place % 20
), longer_windows AS (
    SELECT doc_id, 20 << doublings AS length, hash(tiles[first:first + (1 << doublings) - 1]) AS content
    FROM (
        SELECT *, unnest(range(1, len(tiles) - (1 << doublings) + 2)) AS first
        FROM (SELECT *, unnest(range(floor(log2(len(tiles)))::BIGINT + 1)) AS doublings FROM tilings)
    )
), longest AS (
    SELECT doc_id, max(length) AS longest_repeat
    FROM (SELECT * FROM longer_windows QUALIFY count(*) OVER (PARTITION BY length, content) > 1) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256, coalesce(longest_repeat, 0) AS longest_repeat
FROM texts LEFT JOIN kept USING (doc_id) LEFT JOIN longest USING (doc_id)
