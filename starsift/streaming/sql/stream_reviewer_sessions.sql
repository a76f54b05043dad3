WITH arrivals AS (
    SELECT reviewer_id AS user_id, asin, make_timestamp(epoch_us(received_at)) AS arrived_at
    FROM raw_reviews WHERE reviewer_id != ''
),
marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY user_id ORDER BY arrived_at) + INTERVAL 30 MINUTE
                  AS after_pause
    FROM arrivals
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY arrived_at) AS sitting FROM marked
)
SELECT user_id, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS records,
       count(DISTINCT asin) AS products
FROM numbered GROUP BY user_id, sitting
