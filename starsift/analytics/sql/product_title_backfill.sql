WITH $curation
SELECT review_id, product_id, listing_id,
       if(c.product_title IN ('', 'unknown'), coalesce(trim(l.title, ' '), 'unknown'), c.product_title)
           AS product_title,
       if(c.product_title IN ('', 'unknown'), if(listing_id IS NULL, 'none', 'listing'), 'review') AS title_source
FROM curated c
LEFT JOIN (SELECT * FROM product_listings WHERE trim(title, ' ') != '') l
    ON asin = product_id AND make_timestamp(epoch_us(crawled_at))::DATE <= review_date
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC, listing_id DESC) = 1
