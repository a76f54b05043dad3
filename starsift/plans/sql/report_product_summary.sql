WITH $curation, $marts
SELECT row_number() OVER (ORDER BY total_reviews DESC, product_id, product_title, category) AS sort_position, *
FROM product_mart
