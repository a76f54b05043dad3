WITH $curation
SELECT review_id, source_file, verified
FROM tested WHERE verified_word NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
