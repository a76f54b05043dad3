WITH $curation,
counted AS (
    SELECT product_id, review_id, star_rating, make_timestamp(epoch_us(received_at)) AS arrived_at
    FROM tested WHERE first_broken_rule IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, review_id ORDER BY received_at, star_rating) = 1
),
runs AS (
    SELECT *, count(*) FILTER (star_rating > 2) OVER (PARTITION BY product_id ORDER BY arrived_at, review_id) AS run
    FROM counted
)
SELECT product_id, first(review_id ORDER BY arrived_at, review_id) AS first_review_id,
       min(arrived_at) AS started_at, list(arrived_at ORDER BY arrived_at)[3] AS alerted_at,
       max(arrived_at) AS last_at, count(*) AS streak_length
FROM runs WHERE star_rating <= 2 GROUP BY product_id, run HAVING count(*) >= 3
