WITH $parsed_lines
SELECT source_file, count(*) AS records, count(corrupt_line) AS malformed_records, count(DISTINCT asin) AS products
FROM parsed GROUP BY ALL
