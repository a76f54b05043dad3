WITH $curation
SELECT category, star_rating, count(*) AS total_reviews,
       count(*) FILTER (sentiment_label = 'positive') AS positive_reviews,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral_reviews,
       count(*) FILTER (sentiment_label = 'negative') AS negative_reviews,
       CASE WHEN star_rating <= 2 THEN negative_reviews WHEN star_rating = 3 THEN neutral_reviews
            ELSE positive_reviews END::DOUBLE / total_reviews AS agreement,
       CASE WHEN star_rating <= 2 THEN positive_reviews WHEN star_rating = 3 THEN 0
            ELSE negative_reviews END AS contradictions
FROM enriched GROUP BY category, star_rating
