WITH $curation
SELECT review_id, kept, review_date, helpful_votes, star_rating, review_title, product_title, category,
       verified_purchase
FROM ranked
