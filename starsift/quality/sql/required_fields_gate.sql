WITH $parsed_lines,
expected AS (
    SELECT source_file,
           unnest(['reviewerID', 'asin', 'reviewText', 'reviewTime', 'unixReviewTime', 'overall']) AS field_name
    FROM (SELECT DISTINCT source_file FROM review_lines)
)
SELECT source_file, field_name, count(line_id) AS lines_with_field, count(line_id) > 0 AS present,
       min(count(line_id)) OVER (PARTITION BY source_file) > 0 AS file_passed
FROM expected LEFT JOIN line_fields USING (source_file, field_name)
GROUP BY source_file, field_name
