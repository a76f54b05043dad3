WITH $curation
SELECT row_number() OVER (ORDER BY review_date, category) AS sort_position, review_date,
       ((20000 * sum(star_rating) + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS avg_rating
FROM curated GROUP BY review_date, category
