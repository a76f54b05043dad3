WITH $curation
SELECT product_id, count(*) AS total_reviews,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date
FROM curated WHERE product_id NOT IN (SELECT asin FROM product_listings) GROUP BY ALL
