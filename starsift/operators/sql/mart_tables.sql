-- The four summaries of "enriched". A mean s / n is rounded half away from zero as (2s + n) // 2n.
mart_measures AS (
    SELECT product_id, product_title, review_date, category,
           count(*) AS total_reviews,
           ((20000 * sum(star_rating) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_rating,
           ((20000 * sum(helpful_votes) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_helpful_votes,
           (sign(sum(millionths)) * ((2 * abs(sum(millionths)) + 100 * count(*)) // (200 * count(*))))::DOUBLE
               / 10000 AS avg_sentiment_score,
           sum(helpful_votes)::BIGINT AS total_helpful_votes,
           count(*) FILTER (sentiment_label = 'positive') AS positive_review_count,
           count(*) FILTER (sentiment_label = 'negative') AS negative_review_count,
           count(*) FILTER (sentiment_label = 'neutral') AS neutral_review_count
    FROM enriched
    GROUP BY GROUPING SETS ((product_id, product_title, category), (review_date, category), (category))
),
product_mart AS (
    SELECT product_id, product_title, category, total_reviews, avg_rating, avg_helpful_votes, avg_sentiment_score
    FROM mart_measures WHERE product_id IS NOT NULL
),
daily_mart AS (
    SELECT review_date, category, total_reviews, avg_rating, avg_sentiment_score, total_helpful_votes
    FROM mart_measures WHERE review_date IS NOT NULL
),
category_mart AS (
    SELECT category, total_reviews, avg_rating, avg_sentiment_score, COLUMNS('_review_count')
    FROM mart_measures WHERE product_id IS NULL AND review_date IS NULL
),
complaint_mart AS (
    SELECT category, keyword_theme, count(*) AS negative_review_count
    FROM enriched WHERE sentiment_label = 'negative' GROUP BY ALL
)
