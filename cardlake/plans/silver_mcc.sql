SELECT mcc, first(mcc_description ORDER BY mcc_description NULLS FIRST) AS mcc_description
FROM category_entries
GROUP BY mcc
