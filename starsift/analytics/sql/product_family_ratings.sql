WITH RECURSIVE reviews AS (WITH $curation SELECT * FROM curated),
links AS (
    SELECT DISTINCT unnest([asin, variant_of]) AS source, unnest([variant_of, asin]) AS target
    FROM product_listings WHERE variant_of != ''
),
products AS (
    SELECT asin AS product_id FROM product_listings
    UNION SELECT source FROM links UNION SELECT product_id FROM reviews
),
reachable(product_id, relative) AS (
    SELECT product_id, product_id FROM products
    UNION SELECT product_id, target FROM reachable JOIN links ON source = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size,
       coalesce(sum(n), 0)::BIGINT AS family_reviews, sum(stars)::DOUBLE / sum(n) AS family_rating
FROM reachable
LEFT JOIN (SELECT product_id AS relative, count(*) AS n, sum(star_rating) AS stars FROM reviews GROUP BY ALL)
    USING (relative)
GROUP BY ALL
