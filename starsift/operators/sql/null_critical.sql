WITH $curation
SELECT review_id, product_id, review_date, star_rating, 'null_critical_columns' AS rejection_reason,
       'run-1' AS run_id, 'raw_reviews' AS source_file, TIMESTAMP '2025-01-01' AS ingestion_ts
FROM tested WHERE product_id IS NULL OR review_date IS NULL OR star_rating IS NULL
