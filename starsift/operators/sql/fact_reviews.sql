WITH $curation
SELECT review_id, product_id, user_id, review_date, category, star_rating, helpful_votes, sentiment_label,
       sentiment_score, review_length, 'run-1' AS run_id
FROM enriched
