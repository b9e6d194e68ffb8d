WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row, place, word, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), kept AS (
    SELECT row, place, word FROM (SELECT *, size = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS twice FROM windows)
    QUALIFY NOT bool_or(twice) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING)
), rests AS (
    SELECT row, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN rests USING (row)
