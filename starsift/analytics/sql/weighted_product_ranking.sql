WITH $curation,
means AS (
    SELECT category, (20000 * sum(star_rating) + count(*)) // (2 * count(*)) AS mean FROM curated GROUP BY ALL
),
rated AS (
    SELECT category, product_id, count(*) AS total_reviews,
           ((2 * (10000 * sum(star_rating) + 10 * max(mean)) + count(*) + 10) // (2 * (count(*) + 10)))::DOUBLE
               / 10000 AS weighted_rating
    FROM curated JOIN means USING (category) GROUP BY ALL
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY weighted_rating DESC, total_reviews DESC, product_id)
           ::INTEGER AS category_rank,
       product_id, total_reviews, weighted_rating
FROM rated QUALIFY category_rank <= 20
