WITH $parsed_lines,
raw_reviews AS (SELECT *, [helpful_first] AS helpful, 'electronics' AS category FROM parsed),
$curation, $marts, $totals
SELECT * FROM table_totals
