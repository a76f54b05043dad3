WITH $merge, enriched AS (SELECT * FROM merged), $marts, $totals
SELECT * FROM mart_totals
