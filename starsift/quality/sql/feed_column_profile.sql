WITH names AS (
    SELECT unnest(['reviewer_id', 'asin', 'review_text', 'summary', 'review_time', 'verified', 'title', 'category'])
        AS column_name
),
cells AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (regexp_full_match(cell, '[ \t\n\v\f\r]*')), 0)::BIGINT AS blank_count,
       count(cell) AS distinct_count,
       min(length(cell))::INTEGER AS min_length,
       max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN cells USING (column_name) GROUP BY ALL
