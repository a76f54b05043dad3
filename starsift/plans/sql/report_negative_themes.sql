WITH $curation, $marts
SELECT row_number() OVER (ORDER BY negative_review_count DESC, category, keyword_theme) AS sort_position, *
FROM complaint_mart
