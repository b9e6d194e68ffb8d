SELECT
    *,
    -- Division of decimals gives a double here, so the ratio is rounded in whole numbers.
    CASE WHEN yearly_income > 0 THEN (
        sign(total_debt)
        * ((abs(total_debt)::DECIMAL(30, 2) * 2000000 + yearly_income::DECIMAL(30, 2) * 100)::HUGEINT
            // (yearly_income::DECIMAL(30, 2) * 200)::HUGEINT)::DECIMAL(23, 0)
        * 0.0001
    )::DECIMAL(23, 4) END AS debt_to_income_ratio,
    CASE
        WHEN current_age >= 60 THEN '60_PLUS'
        WHEN current_age >= 40 THEN '40_TO_59'
        WHEN current_age >= 25 THEN '25_TO_39'
        WHEN current_age IS NOT NULL THEN 'UNDER_25'
        ELSE 'UNKNOWN'
    END AS age_group,
    CASE
        WHEN credit_score >= 800 THEN 'EXCELLENT'
        WHEN credit_score >= 740 THEN 'VERY_GOOD'
        WHEN credit_score >= 670 THEN 'GOOD'
        WHEN credit_score >= 580 THEN 'FAIR'
        WHEN credit_score IS NOT NULL THEN 'POOR'
        ELSE 'UNKNOWN'
    END AS credit_score_band
FROM (SELECT DISTINCT ON (client_id) * FROM cleaned_users ORDER BY ALL NULLS FIRST)
