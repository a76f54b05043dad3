WITH $curation,
brands AS (
    SELECT asin AS product_id, first(lower(trim(brand, ' ')) ORDER BY crawled_at DESC, listing_id DESC) AS latest
    FROM product_listings WHERE trim(brand, ' ') != '' GROUP BY ALL
)
SELECT coalesce(latest, 'unknown') AS brand, count(DISTINCT product_id) AS products, count(*) AS total_reviews,
       ((20000 * sum(star_rating) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_rating,
       (count(*) FILTER (sentiment_label = 'negative'))::DOUBLE / count(*) AS negative_share
FROM enriched LEFT JOIN brands USING (product_id) GROUP BY ALL
