WITH held_back AS (
    WITH $curation
    SELECT *, coalesce((review_date IS NULL OR review_date > DATE '2025-01-01')
                       AND unix_review_time BETWEEN 1 AND 1735775999, false) AS repaired,
           CASE WHEN repaired THEN DATE '1970-01-01' + (unix_review_time // 86400)::INTEGER
                ELSE review_date END AS new_date
    FROM quarantined WHERE kept
)
SELECT review_id, rejection_reason AS old_reason, new_date AS review_date, repaired,
       CASE WHEN user_id IS NULL OR product_id IS NULL OR new_date IS NULL OR text = ''
                THEN 'missing_critical_fields'
            WHEN star_rating NOT BETWEEN 1 AND 5 OR helpful_votes < 0 THEN 'accepted_values_violation'
            WHEN new_date > DATE '2025-01-01' THEN 'future_date'
            WHEN star_rating IS NULL THEN 'null_critical_columns' END AS new_reason,
       new_reason IS NULL AS released
FROM held_back
