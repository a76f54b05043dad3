WITH $curation,
products AS (
    SELECT product_id, product_title, category,
           ((20000 * sum(star_rating) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_rating
    FROM curated GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_rating DESC, product_id, product_title, category) AS sort_position,
       product_id, product_title, avg_rating
FROM products QUALIFY sort_position <= 20
