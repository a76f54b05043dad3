WITH $curation
SELECT 'silver' AS layer, true AS present, count(*) AS row_count FROM curated
UNION ALL SELECT 'quarantine', true, count(*) FROM quarantined
UNION ALL SELECT 'daily_review_metrics', false, NULL
