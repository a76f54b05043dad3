WITH RECURSIVE posts AS (
    WITH $curation
    SELECT review_id, user_id, lower(review_text) AS text FROM curated WHERE user_id != '' AND review_length >= 100
),
links AS (
    SELECT a.review_id, a.user_id, b.user_id AS other
    FROM posts a JOIN posts b ON a.text = b.text AND a.user_id != b.user_id
),
reachable(user_id, member) AS (
    SELECT user_id, user_id FROM links
    UNION SELECT reachable.user_id, other FROM reachable JOIN links ON links.user_id = member
)
SELECT *
FROM (SELECT user_id, min(member) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY ALL)
JOIN (SELECT user_id, count(DISTINCT review_id) AS shared_reviews FROM links GROUP BY ALL) USING (user_id)
