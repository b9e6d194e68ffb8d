-- Every entry of every label file. The id is null where the key is unreadable.
SELECT
    file_name,
    delivery_date,
    TRY_CAST(regexp_extract(key, '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1) AS BIGINT) AS transaction_id,
    CASE lower(trim(value, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_fraud
FROM (
    SELECT file_name, delivery_date, unnest(json_keys(target)) AS key, unnest(target ->> '$.*') AS value
    FROM label_documents
)
