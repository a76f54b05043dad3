WITH $curation, $marts
SELECT * FROM product_mart
