WITH $curation, $marts
SELECT * FROM category_mart
