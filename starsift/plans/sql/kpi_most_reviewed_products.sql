WITH $curation
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id, product_title, category) AS sort_position,
       product_id, product_title, count(*) AS total_reviews
FROM curated GROUP BY product_id, product_title, category QUALIFY sort_position <= 20
