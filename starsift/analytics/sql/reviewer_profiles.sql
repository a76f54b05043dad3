WITH $curation,
counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, review_date) AS that_day,
           count(*) OVER (PARTITION BY user_id, category) AS that_category
    FROM curated WHERE user_id != ''
)
SELECT user_id, count(*) AS total_reviews, count(DISTINCT product_id) AS products,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date,
       ((20000 * sum(star_rating) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_rating,
       (count(*) FILTER (verified_purchase))::DOUBLE / count(*) AS verified_share,
       sum(helpful_votes)::BIGINT AS total_helpful_votes, max(that_day) AS busiest_day_reviews,
       first(category ORDER BY that_category DESC, category) AS top_category
FROM counted GROUP BY ALL
