WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS row
    FROM documents
), places AS (
    SELECT row, place, CASE
        WHEN word = 'cc' AND lead(word) OVER ahead = 'by' THEN 'cc-by'
        WHEN concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead) = 'general public license' THEN 'gpl'
        WHEN concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead) = 'all rights reserved' THEN 'reserved'
    END AS label
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
    WINDOW ahead AS (PARTITION BY row ORDER BY place)
), found AS (
    SELECT row, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS names
    FROM places WHERE label IS NOT NULL GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word, coalesce(names, '') AS base_labels
FROM split LEFT JOIN found USING (row)
