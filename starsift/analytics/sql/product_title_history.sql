WITH snapshots AS (
    SELECT asin AS product_id, make_timestamp(epoch_us(crawled_at)) AS seen_at,
           arg_max(trim(title, ' '), listing_id) AS product_title
    FROM product_listings WHERE trim(title, ' ') != '' GROUP BY ALL
),
changes AS (
    SELECT * FROM snapshots
    QUALIFY product_title IS DISTINCT FROM lag(product_title) OVER (PARTITION BY product_id ORDER BY seen_at)
)
SELECT product_id, (row_number() OVER history)::INTEGER AS version_no, product_title, seen_at AS valid_from,
       lead(seen_at) OVER history AS valid_to, lead(seen_at) OVER history IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY product_id ORDER BY seen_at)
