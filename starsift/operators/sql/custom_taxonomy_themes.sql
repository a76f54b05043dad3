WITH $curation
SELECT review_id,
       coalesce(first(theme ORDER BY theme_rank, theme), 'other') AS theme,
       count(DISTINCT k.theme)::INTEGER AS theme_count,
       coalesce(string_agg(DISTINCT k.theme, ',' ORDER BY k.theme), '') AS all_themes
FROM (SELECT review_id, lower(review_text) AS lowered FROM curated)
LEFT JOIN theme_keywords k ON phrase != '' AND contains(lowered, lower(phrase))
GROUP BY review_id
