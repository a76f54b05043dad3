WITH $parsed_lines
SELECT * EXCLUDE (line_id), row_number() OVER (PARTITION BY source_file ORDER BY line_id)::INTEGER AS record_no,
       count(*) OVER (PARTITION BY source_file) AS file_records
FROM parsed QUALIFY record_no <= 5
