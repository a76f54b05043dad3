WITH $curation
SELECT row_number() OVER (ORDER BY sum(helpful_votes) DESC, category) AS sort_position,
       category, sum(helpful_votes)::BIGINT AS helpful_votes
FROM curated GROUP BY category
