WITH $curation, $marts, $totals
SELECT * FROM mart_totals
