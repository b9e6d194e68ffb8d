WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row, place, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT row, place FROM windows WHERE size = 5 QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1
), covered AS (
    SELECT row, count(DISTINCT word) AS n FROM (SELECT row, unnest(range(place, place + 5)) AS word FROM repeated)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row)
