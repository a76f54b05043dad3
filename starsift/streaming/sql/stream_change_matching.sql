WITH deliveries AS (WITH $curation SELECT review_id, epoch_us(received_at) AS received FROM cleaned),
changes AS (
    WITH raw_reviews AS (SELECT * FROM review_changes), $curation
    SELECT change_id, change_type, review_id, epoch_us(changed_at) AS changed FROM cleaned
)
SELECT change_id, change_type, c.review_id, make_timestamp(max(received)) AS matched_received_at,
       min(changed - received) // 1000000 AS delay_seconds
FROM changes c
LEFT JOIN deliveries d ON d.review_id = c.review_id AND received BETWEEN changed - 720 * 3600000000 AND changed
GROUP BY ALL
