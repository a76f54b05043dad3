WITH $merge
SELECT review_id, product_id, review_date, category, star_rating, helpful_votes, sentiment_label, row_state
FROM merged
