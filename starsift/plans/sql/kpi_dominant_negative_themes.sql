WITH $curation
SELECT row_number() OVER (ORDER BY count(*) DESC, category, keyword_theme) AS sort_position,
       category, keyword_theme, count(*) AS negatives
FROM enriched WHERE sentiment_label = 'negative' GROUP BY category, keyword_theme
