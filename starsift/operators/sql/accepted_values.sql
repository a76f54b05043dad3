WITH $curation
SELECT review_id, source_file, overall, star_rating, helpful_votes
FROM tested WHERE star_rating NOT BETWEEN 1 AND 5 OR helpful_votes < 0
