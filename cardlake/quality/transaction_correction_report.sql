WITH repeated AS (
    SELECT count(DISTINCT [COLUMNS(
        '^(transaction_(timestamp|method|errors)|client_id|card_id|amount|merchant_.*|mcc)$'
    )]) AS "\0"
    FROM valid_transactions
    GROUP BY transaction_id
    HAVING count(*) > 1
), counts AS (
    SELECT count(*) AS repeated_ids, count(nullif(COLUMNS(*), 1)) AS "\0" FROM repeated
)
SELECT column_name, repeated_ids, corrected_ids, corrected_ids / nullif(repeated_ids, 0) AS corrected_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (repeated_ids)) INTO NAME column_name VALUE corrected_ids)
