WITH $curation
SELECT review_id, user_id, product_id, star_rating, helpful_votes, review_date FROM tested
