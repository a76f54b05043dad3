WITH $curation
SELECT product_id,
       count(*) FILTER (verified_purchase) AS verified_reviews,
       count(*) FILTER (NOT verified_purchase) AS unverified_reviews,
       (sum(star_rating) FILTER (verified_purchase))::DOUBLE / verified_reviews AS verified_rating,
       (sum(star_rating) FILTER (NOT verified_purchase))::DOUBLE / unverified_reviews AS unverified_rating,
       unverified_rating - verified_rating AS rating_gap
FROM curated GROUP BY product_id
