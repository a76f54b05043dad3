WITH $curation
SELECT review_id, user_id, product_id, review_date, review_length,
       first_broken_rule IS DISTINCT FROM 'missing_critical_fields' AS is_valid
FROM tested
