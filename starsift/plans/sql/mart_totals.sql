-- The control totals of the six marts.
mart_totals AS (
    SELECT 'fact_reviews' AS table_name, count(*) AS row_count, count(DISTINCT category) AS categories,
           count(*) AS reviews
    FROM enriched
    UNION ALL
    SELECT unnest(['dim_products', 'product_review_summary']), count(*), count(DISTINCT category),
           coalesce(sum(total_reviews), 0)::BIGINT
    FROM product_mart
    UNION ALL
    SELECT 'daily_review_metrics', count(*), count(DISTINCT category), coalesce(sum(total_reviews), 0)::BIGINT
    FROM daily_mart
    UNION ALL
    SELECT 'category_sentiment_summary', count(*), count(*), coalesce(sum(total_reviews), 0)::BIGINT
    FROM category_mart
    UNION ALL
    SELECT 'negative_theme_summary', count(*), count(DISTINCT category),
           coalesce(sum(negative_review_count), 0)::BIGINT
    FROM complaint_mart
),
table_totals AS (
    SELECT table_name, row_count, reviews FROM mart_totals
    UNION ALL SELECT 'bronze', count(*), count(*) FROM raw_reviews
    UNION ALL SELECT 'silver', count(*), count(*) FROM curated
    UNION ALL SELECT 'quarantine', count(*), count(*) FROM quarantined
)
