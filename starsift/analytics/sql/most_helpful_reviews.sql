WITH $curation
SELECT product_id, if(star_rating >= 4, 'favourable', 'critical') AS stance,
       row_number() OVER (PARTITION BY product_id, stance ORDER BY helpful_votes DESC, review_date DESC, review_id)
           ::INTEGER AS helpful_rank,
       review_id, star_rating, helpful_votes, review_title
FROM curated QUALIFY helpful_rank <= 3
