WITH $curation
SELECT category, review_year, sentiment_label, count(*) AS total_reviews,
       count(DISTINCT user_id) AS reviewers, count(DISTINCT product_id) AS products,
       ((20000 * sum(star_rating) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_rating,
       sum(helpful_votes)::BIGINT AS total_helpful_votes
FROM enriched GROUP BY CUBE (category, review_year, sentiment_label) HAVING count(*) > 0
