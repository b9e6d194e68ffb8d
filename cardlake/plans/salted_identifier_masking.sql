SELECT DISTINCT entity, entity_id, sha256('example-salt' || nullif(secret, '')) AS token
FROM (
    SELECT 'card', read_id, card_number FROM parsed_cards WHERE delivery_date IS NULL
    UNION ALL SELECT 'client', read_id, address FROM parsed_users
) AS secrets (entity, entity_id, secret)
WHERE entity_id IS NOT NULL
