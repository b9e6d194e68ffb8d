-- The fields of every non-blank line of the transaction files. The header has number 1.
SELECT file_name, number, [
    nullif(
        CASE WHEN field[2] = '"' THEN replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
        ELSE field[2:] END,
        ''
    )
    FOR field IN regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*)?[^,]*')
] AS fields
FROM (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (
        SELECT file_name, [
            line FOR line IN string_split(replace(file_text, e'\r\n', e'\n'), e'\n')
            IF regexp_matches(line, '\S')
        ] AS lines
        FROM bronze_transaction_files
    )
)
