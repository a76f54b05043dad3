WITH $curation,
daily AS (SELECT product_id, review_date, count(*) AS n FROM curated GROUP BY ALL),
burst_days AS (
    SELECT product_id, review_date FROM daily d
    WHERE n >= 3 AND 28 * n >= 5 * (SELECT coalesce(sum(b.n), 0) FROM daily b
                                    WHERE b.product_id = d.product_id
                                      AND b.review_date BETWEEN d.review_date - 28 AND d.review_date - 1)
),
starts AS (
    SELECT product_id, review_date AS start_date FROM burst_days
    EXCEPT SELECT product_id, review_date + 1 FROM burst_days
),
runs AS (
    SELECT product_id, review_date, max(start_date) AS start_date
    FROM burst_days JOIN starts USING (product_id) WHERE starts.start_date <= review_date GROUP BY ALL
)
SELECT product_id, start_date, max(review_date) AS end_date, count(*) AS total_reviews,
       sum(star_rating)::DOUBLE / count(*) AS avg_rating,
       (count(*) FILTER (NOT verified_purchase))::DOUBLE / count(*) AS unverified_share
FROM curated JOIN runs USING (product_id, review_date) GROUP BY ALL
