WITH $curation,
daily AS (SELECT category, review_date, count(*) AS n, sum(star_rating) AS stars FROM curated GROUP BY ALL),
calendar AS (
    SELECT category, unnest(generate_series(min(review_date), max(review_date), INTERVAL 1 DAY))::DATE AS trend_date
    FROM daily GROUP BY category
),
reach AS (SELECT *, review_date + age::INTEGER AS trend_date FROM (SELECT *, unnest(range(30)) AS age FROM daily))
SELECT category, trend_date,
       coalesce(sum(n) FILTER (age = 0), 0)::BIGINT AS total_reviews,
       coalesce(sum(n) FILTER (age < 7), 0)::BIGINT AS reviews_7d,
       coalesce(sum(n), 0)::BIGINT AS reviews_30d,
       (sum(stars) FILTER (age < 7))::DOUBLE / reviews_7d AS avg_rating_7d,
       sum(stars)::DOUBLE / reviews_30d AS avg_rating_30d
FROM calendar LEFT JOIN reach USING (category, trend_date) GROUP BY category, trend_date
