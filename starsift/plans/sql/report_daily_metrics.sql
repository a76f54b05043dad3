WITH $curation, $marts
SELECT row_number() OVER (ORDER BY review_date, category) AS sort_position, * FROM daily_mart
