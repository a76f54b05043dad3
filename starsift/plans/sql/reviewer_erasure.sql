WITH $curation
SELECT review_id, user_id, product_id, review_date, star_rating
FROM curated WHERE NOT EXISTS (SELECT 1 FROM erasure_requests WHERE reviewer_id = user_id)
