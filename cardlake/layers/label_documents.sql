-- Every label file with its JSON, if it is well-formed, and the value of its last "target".
SELECT
    *,
    list_reverse(document -> '$.*')[list_position(list_reverse(json_keys(document)), 'target')] AS target
FROM (SELECT *, TRY_CAST(file_text AS JSON) AS document FROM bronze_label_files)
