WITH $curation
SELECT review_id, review_text, review_title, product_title, category, verified_purchase, review_length,
       title_length, review_year, review_month, review_week, helpful_vote_ratio
FROM tested
