WITH $curation,
dated AS (SELECT *, date_trunc('week', review_date)::DATE AS week_start FROM enriched),
totals AS (SELECT category, week_start, count(*) AS week_reviews FROM dated GROUP BY ALL),
complaints AS (
    SELECT category, keyword_theme, week_start, count(*) AS negative_reviews
    FROM dated WHERE sentiment_label = 'negative' GROUP BY ALL
),
shifted AS (SELECT category, keyword_theme, week_start + 7 AS week_start, negative_reviews AS earlier FROM complaints)
SELECT complaints.*, week_reviews, negative_reviews::DOUBLE / week_reviews AS negative_rate,
       coalesce(earlier, 0) AS previous_negative_reviews
FROM complaints JOIN totals USING (category, week_start) LEFT JOIN shifted USING (category, keyword_theme, week_start)
