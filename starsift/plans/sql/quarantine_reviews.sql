WITH $curation
SELECT review_id, rejection_reason, product_id, user_id, review_text, review_title, star_rating, helpful_votes,
       review_date, category,
       if(is_enriched, sentiment_label, NULL) AS sentiment_label,
       if(is_enriched, keyword_theme, NULL) AS keyword_theme,
       'run-1' AS run_id, 'raw_reviews' AS source_file, TIMESTAMP '2025-01-01' AS ingestion_ts
FROM (SELECT *, kept AND first_broken_rule != 'missing_critical_fields' AS is_enriched FROM quarantined)
JOIN sentiments USING (text)
