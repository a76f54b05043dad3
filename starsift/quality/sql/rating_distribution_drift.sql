WITH $curation,
dated AS (SELECT category, date_trunc('month', review_date)::DATE AS month_start, star_rating FROM curated),
cells AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS stars FROM (SELECT DISTINCT category, month_start FROM dated)),
counts AS (
    SELECT category, c.month_start, stars,
           count(*) FILTER (d.month_start = c.month_start) AS month_reviews,
           count(*) FILTER (d.month_start < c.month_start) AS baseline_reviews,
           (count(*) FILTER (d.month_start = c.month_start AND star_rating = stars) + 0.5)
               / (month_reviews + 2.5) AS share,
           (count(*) FILTER (d.month_start < c.month_start AND star_rating = stars) + 0.5)
               / (baseline_reviews + 2.5) AS usual
    FROM cells c JOIN dated d USING (category)
    WHERE d.month_start BETWEEN c.month_start - INTERVAL 12 MONTH AND c.month_start
    GROUP BY category, c.month_start, stars
)
SELECT category, month_start, month_reviews, baseline_reviews,
       sum((share - usual) * ln(share / usual)) AS stability_index,
       stability_index > greatest(0.1, 18.467 * (1 / month_reviews + 1 / baseline_reviews)) AS drifted
FROM counts WHERE baseline_reviews > 0 GROUP BY category, month_start, month_reviews, baseline_reviews
