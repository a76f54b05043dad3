WITH $curation,
counts AS (
    SELECT table_name, count(is_curated) AS row_count,
           count(COLUMNS(['review_id', 'product_id', 'review_date', 'category', 'star_rating',
                          'sentiment_label', 'sentiment_score']))
    FROM (VALUES ('candidates'), ('silver'), ('fact_reviews')) checked(table_name)
    LEFT JOIN (SELECT *, kept AND first_broken_rule IS NULL AS is_curated FROM ranked JOIN sentiments USING (text))
        ON is_curated OR table_name = 'candidates'
    GROUP BY table_name
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, row_count = filled AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
