WITH $curation
SELECT rejection_reason,
       row_number() OVER (PARTITION BY rejection_reason ORDER BY review_id, review_time NULLS FIRST,
                          overall NULLS FIRST, helpful_votes, user_id NULLS FIRST,
                          product_id NULLS FIRST, review_text)::INTEGER AS example_no,
       review_id, review_time, overall, helpful_votes, user_id, product_id, review_text
FROM quarantined QUALIFY example_no <= 5
