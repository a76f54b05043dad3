WITH $curation,
dated AS (SELECT *, date_trunc('month', review_date)::DATE AS month_start FROM enriched),
months AS (SELECT product_id, month_start, count(*) AS n, sum(star_rating) AS stars FROM dated GROUP BY ALL),
leading_themes AS (
    SELECT product_id, month_start, keyword_theme AS top_theme FROM dated WHERE sentiment_label = 'negative'
    GROUP BY product_id, month_start, keyword_theme
    QUALIFY row_number() OVER (PARTITION BY product_id, month_start ORDER BY count(*) DESC, keyword_theme) = 1
),
drops AS (
    SELECT m.product_id, m.month_start, m.n AS month_reviews, m.stars::DOUBLE / m.n AS month_rating,
           sum(b.n)::BIGINT AS baseline_reviews, sum(b.stars)::DOUBLE / sum(b.n) AS baseline_rating
    FROM months m
    JOIN months b ON b.product_id = m.product_id AND date_diff('month', b.month_start, m.month_start) BETWEEN 1 AND 6
    GROUP BY m.product_id, m.month_start, m.n, m.stars
    HAVING m.n >= 3 AND sum(b.n) >= 5 AND sum(b.stars) * m.n - m.stars * sum(b.n) >= m.n * sum(b.n)
)
SELECT * FROM drops LEFT JOIN leading_themes USING (product_id, month_start)
