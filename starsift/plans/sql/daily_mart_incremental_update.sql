WITH $merge, enriched AS (SELECT * FROM merged), $marts
SELECT daily_mart.*, coalesce(reviews, 0) AS previous_reviews
FROM daily_mart
LEFT JOIN (SELECT review_date, category, count(*) AS reviews FROM stored GROUP BY ALL) USING (review_date, category)
