WITH $curation
SELECT *, deduped_rows = curated_rows + rejected_rows AND source_rows = deduped_rows + duplicate_rows AS balanced
FROM (SELECT (SELECT count(*) FROM raw_reviews) AS source_rows,
             (SELECT count(DISTINCT review_id) FROM tested) AS deduped_rows,
             (SELECT count(*) FROM curated) AS curated_rows,
             (SELECT count(*) FROM quarantined WHERE NOT kept) AS duplicate_rows,
             (SELECT count(*) FROM quarantined WHERE kept) AS rejected_rows)
