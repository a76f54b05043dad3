WITH $curation
SELECT review_id, product_id, review_date, star_rating
FROM curated WHERE review_id NOT IN (SELECT review_id FROM tested WHERE first_broken_rule IS NOT NULL)
