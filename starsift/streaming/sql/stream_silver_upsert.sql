WITH $curation
SELECT review_id, coalesce(first_broken_rule, 'curated') AS outcome, review_date, star_rating, helpful_votes,
       if(first_broken_rule IS NULL, sentiment_label, NULL) AS sentiment_label,
       count(*) OVER (PARTITION BY review_id) - 1 AS surplus_copies
FROM ranked JOIN sentiments USING (text) QUALIFY kept
