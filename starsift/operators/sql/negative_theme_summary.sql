WITH $curation, $marts
SELECT * FROM complaint_mart
