WITH cells AS (
    SELECT 'bronze_transactions' AS table_name, unnest([
        {'name': 'id', 'text': id, 'lost': read_id IS NULL},
        {'name': 'date', 'text': date, 'lost': read_date IS NULL},
        {'name': 'client_id', 'text': client_id, 'lost': read_client_id IS NULL},
        {'name': 'card_id', 'text': card_id, 'lost': read_card_id IS NULL},
        {'name': 'amount', 'text': amount, 'lost': read_amount IS NULL},
        {'name': 'merchant_id', 'text': merchant_id, 'lost': read_merchant_id IS NULL},
        {'name': 'mcc', 'text': mcc, 'lost': read_mcc IS NULL}
    ], recursive := true)
    FROM parsed_transactions
    UNION ALL
    SELECT 'bronze_cards' AS table_name, unnest([
        {'name': 'id', 'text': id, 'lost': read_id IS NULL},
        {'name': 'client_id', 'text': client_id, 'lost': read_client_id IS NULL},
        {'name': 'expires', 'text': expires, 'lost': read_expires IS NULL},
        {'name': 'has_chip', 'text': has_chip, 'lost': read_has_chip IS NULL},
        {'name': 'num_cards_issued', 'text': num_cards_issued, 'lost': read_num_cards_issued IS NULL},
        {'name': 'credit_limit', 'text': credit_limit, 'lost': read_credit_limit IS NULL},
        {'name': 'acct_open_date', 'text': acct_open_date, 'lost': read_acct_open_date IS NULL},
        {'name': 'year_pin_last_changed', 'text': year_pin_last_changed, 'lost': read_year_pin_last_changed IS NULL},
        {'name': 'card_on_dark_web', 'text': card_on_dark_web, 'lost': read_card_on_dark_web IS NULL}
    ], recursive := true)
    FROM parsed_cards WHERE delivery_date IS NULL
    UNION ALL
    SELECT 'bronze_users' AS table_name, unnest([
        {'name': 'id', 'text': id, 'lost': read_id IS NULL},
        {'name': 'current_age', 'text': current_age, 'lost': read_current_age IS NULL},
        {'name': 'retirement_age', 'text': retirement_age, 'lost': read_retirement_age IS NULL},
        {'name': 'birth_year', 'text': birth_year, 'lost': read_birth_year IS NULL},
        {'name': 'birth_month', 'text': birth_month, 'lost': read_birth_month IS NULL},
        {'name': 'latitude', 'text': latitude, 'lost': read_latitude IS NULL},
        {'name': 'longitude', 'text': longitude, 'lost': read_longitude IS NULL},
        {'name': 'per_capita_income', 'text': per_capita_income, 'lost': read_per_capita_income IS NULL},
        {'name': 'yearly_income', 'text': yearly_income, 'lost': read_yearly_income IS NULL},
        {'name': 'total_debt', 'text': total_debt, 'lost': read_total_debt IS NULL},
        {'name': 'credit_score', 'text': credit_score, 'lost': read_credit_score IS NULL},
        {'name': 'num_credit_cards', 'text': num_credit_cards, 'lost': read_num_credit_cards IS NULL}
    ], recursive := true)
    FROM parsed_users
)
SELECT
    table_name,
    name AS column_name,
    coalesce(sum(n) FILTER (coalesce(text, '') = ''), 0)::BIGINT AS missing_count,
    coalesce(sum(n) FILTER (lost AND text != ''), 0)::BIGINT AS unreadable_count,
    coalesce(sum(n) FILTER (NOT lost), 0)::BIGINT AS readable_count,
    first(text ORDER BY n DESC, text) FILTER (lost AND text != '') AS top_unreadable
FROM (SELECT table_name, name, text, lost, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY table_name, name
