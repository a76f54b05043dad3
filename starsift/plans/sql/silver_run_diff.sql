WITH earlier AS (SELECT * FROM raw_reviews WHERE epoch_us(received_at) < epoch_us(TIMESTAMP '2024-01-01')),
o AS (WITH raw_reviews AS (SELECT * FROM earlier), $curation SELECT * FROM curated),
n AS (WITH $curation SELECT * FROM curated)
SELECT review_id,
       CASE WHEN o.kept IS NULL THEN 'added' WHEN n.kept IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',',
           if(o.category != n.category, 'category', NULL),
           if(o.helpful_votes != n.helpful_votes, 'helpful_votes', NULL),
           if(o.product_title != n.product_title, 'product_title', NULL),
           if(o.review_date != n.review_date, 'review_date', NULL),
           if(o.review_title != n.review_title, 'review_title', NULL),
           if(o.star_rating != n.star_rating, 'star_rating', NULL),
           if(o.verified_purchase != n.verified_purchase, 'verified_purchase', NULL)) END AS changed_columns,
       o.star_rating AS old_rating, n.star_rating AS new_rating
FROM o FULL JOIN n USING (review_id)
WHERE changed_columns IS DISTINCT FROM ''
