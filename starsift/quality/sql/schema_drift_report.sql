WITH $parsed_lines
SELECT source_file, field_name, json_type, count(*) AS line_count, count(*)::DOUBLE / max(objects) AS line_share,
       field_name IN ('reviewerID', 'asin', 'reviewText', 'summary', 'overall', 'helpful', 'reviewTime',
                      'unixReviewTime', 'verified', 'title') AS is_known
FROM line_fields JOIN (SELECT source_file, count(doc) AS objects FROM json_lines GROUP BY ALL) USING (source_file)
GROUP BY source_file, field_name, json_type
