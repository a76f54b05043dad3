WITH $curation, $marts
SELECT * EXCLUDE (avg_helpful_votes) FROM product_mart
