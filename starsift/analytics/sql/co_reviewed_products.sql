WITH $curation,
reviewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS reviewers
    FROM (SELECT DISTINCT user_id, product_id FROM curated WHERE user_id != '' AND product_id != '')
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER AS partner_rank,
       b.product_id AS other_product_id, count(*) AS shared_reviewers,
       count(*)::DOUBLE / (a.reviewers + b.reviewers - count(*)) AS jaccard
FROM reviewed a JOIN reviewed b ON a.user_id = b.user_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.reviewers, b.reviewers
HAVING count(*) >= 3 QUALIFY partner_rank <= 5
