WITH $curation
SELECT review_id, keyword_theme FROM tested
