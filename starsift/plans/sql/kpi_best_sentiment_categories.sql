WITH $curation, $marts
SELECT row_number() OVER (ORDER BY avg_sentiment_score DESC, category) AS sort_position,
       category, avg_sentiment_score
FROM category_mart
