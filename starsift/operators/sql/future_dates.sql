WITH $curation
SELECT review_id, source_file, review_date, (review_date - DATE '2025-01-01')::INTEGER AS days_ahead
FROM tested WHERE days_ahead > 0
