SELECT
    file_name,
    fields[list_position(names, 'id')] AS id,
    fields[list_position(names, 'date')] AS date,
    fields[list_position(names, 'client_id')] AS client_id,
    fields[list_position(names, 'card_id')] AS card_id,
    fields[list_position(names, 'amount')] AS amount,
    fields[list_position(names, 'use_chip')] AS use_chip,
    fields[list_position(names, 'merchant_id')] AS merchant_id,
    fields[list_position(names, 'merchant_city')] AS merchant_city,
    fields[list_position(names, 'merchant_state')] AS merchant_state,
    fields[list_position(names, 'zip')] AS zip,
    fields[list_position(names, 'mcc')] AS mcc,
    fields[list_position(names, 'errors')] AS errors
FROM csv_lines
JOIN (SELECT file_name, [lower(f) FOR f IN fields] AS names FROM csv_lines WHERE number = 1) USING (file_name)
JOIN csv_header_validation USING (file_name)
WHERE loadable AND number > 1
