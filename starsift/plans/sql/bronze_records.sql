-- Bronze without "source_file", which is the path that a run read from.
WITH $parsed_lines
SELECT * EXCLUDE (line_id, source_file), 'run-1' AS run_id, TIMESTAMP '2025-01-01' AS ingestion_ts FROM parsed
