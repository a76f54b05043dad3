WITH $curation,
days AS (SELECT *, (review_date - DATE '1970-01-01') * 86400 AS midnight FROM curated)
SELECT review_id, review_date, unix_review_time,
       CASE WHEN coalesce(unix_review_time, 0) = 0 THEN 'epoch_missing'
            WHEN unix_review_time BETWEEN midnight AND midnight + 86399 THEN NULL
            WHEN unix_review_time BETWEEN midnight * 1000 AND midnight * 1000 + 86399999 THEN 'milliseconds'
            ELSE 'other_day' END AS conflict,
       if(conflict = 'other_day', floor(unix_review_time / 86400)::BIGINT - midnight // 86400, NULL) AS days_apart
FROM days WHERE conflict IS NOT NULL
