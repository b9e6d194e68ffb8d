-- Every member of every well-formed category file.
SELECT
    TRY_CAST(regexp_extract(key, '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1) AS INTEGER) AS mcc,
    mcc_description
FROM (
    SELECT unnest(json_keys(document)) AS key, unnest(document ->> '$.*') AS mcc_description
    FROM (SELECT TRY_CAST(file_text AS JSON) AS document FROM bronze_mcc_files)
)
