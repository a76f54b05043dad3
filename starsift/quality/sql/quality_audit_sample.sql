WITH $curation
SELECT review_id, category, outcome, count(*) OVER stratum AS stratum_rows,
       count(*) OVER stratum::DOUBLE / least(count(*) OVER stratum, 25) AS sample_weight
FROM (SELECT *, coalesce(first_broken_rule, 'curated') AS outcome FROM ranked WHERE kept)
WINDOW stratum AS (PARTITION BY category, outcome)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit-1' || review_id)) <= 25
