WITH $curation
SELECT review_id, product_id, user_id, review_text, review_title, star_rating, helpful_votes, review_date,
       category, product_title, verified_purchase, review_length, title_length, review_year, review_month,
       review_week, helpful_vote_ratio, sentiment_score, sentiment_label, keyword_theme, 'run-1' AS run_id
FROM enriched
