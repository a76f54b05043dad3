WITH $curation
SELECT review_id, count(*) AS copies FROM tested GROUP BY ALL HAVING copies > 1
