WITH $curation
SELECT review_id, first(review_id) OVER posts AS original_review_id, user_id, product_id,
       (review_date - first(review_date) OVER posts)::INTEGER AS days_later,
       star_rating - first(star_rating) OVER posts AS rating_change
FROM curated WHERE user_id != ''
WINDOW posts AS (PARTITION BY user_id, product_id, lower(review_text) ORDER BY review_date, review_id)
QUALIFY review_id != original_review_id
