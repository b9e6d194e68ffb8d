-- Every raw client profile, typed and masked.
SELECT
    read_id AS client_id,
    read_current_age AS current_age,
    read_retirement_age AS retirement_age,
    read_birth_year AS birth_year,
    read_birth_month AS birth_month,
    trim(nullif(gender, ''), ' ') AS gender,
    sha256(nullif(address, '')) AS address_hash,
    read_latitude AS latitude,
    read_longitude AS longitude,
    read_per_capita_income AS per_capita_income,
    read_yearly_income AS yearly_income,
    read_total_debt AS total_debt,
    read_credit_score AS credit_score,
    read_num_credit_cards AS num_credit_cards
FROM parsed_users
