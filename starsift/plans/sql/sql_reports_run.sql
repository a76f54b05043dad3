WITH $curation, $marts
SELECT unnest(['report_daily_metrics', 'kpi_rating_trend']) AS report_name, count(*) AS row_count,
       min(review_date)::VARCHAR AS first_entry
FROM daily_mart
UNION ALL
SELECT unnest(['report_category_sentiment', 'kpi_best_sentiment_categories']), count(*),
       first(category ORDER BY avg_sentiment_score DESC, category)
FROM category_mart
UNION ALL
SELECT unnest(['report_product_summary', 'kpi_most_reviewed_products']), unnest([count(*), least(count(*), 20)]),
       first(product_id ORDER BY total_reviews DESC, product_id)
FROM product_mart
UNION ALL
SELECT 'kpi_top_rated_products', least(count(*), 20), first(product_id ORDER BY avg_rating DESC, product_id)
FROM product_mart
UNION ALL
SELECT unnest(['report_negative_themes', 'kpi_dominant_negative_themes']), count(*),
       first(category ORDER BY negative_review_count DESC, category)
FROM complaint_mart
UNION ALL
SELECT 'kpi_helpful_categories', count(*), first(category ORDER BY votes DESC, category)
FROM (SELECT category, sum(helpful_votes) AS votes FROM curated GROUP BY ALL)
