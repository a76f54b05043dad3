WITH $curation, $marts
SELECT * FROM daily_mart ORDER BY review_date, category LIMIT 20
