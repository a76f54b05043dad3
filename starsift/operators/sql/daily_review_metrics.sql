WITH $curation, $marts
SELECT * FROM daily_mart
