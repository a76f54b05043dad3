-- Silver before and after "review_changes" is merged into it.
stored AS (WITH $curation SELECT * FROM enriched),
deciding AS (
    WITH raw_reviews AS (SELECT * FROM review_changes), $curation
    SELECT * FROM tested JOIN sentiments USING (text)
    WHERE change_type = 'delete' OR (change_type = 'upsert' AND first_broken_rule IS NULL)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT *, 'unchanged' AS row_state FROM stored WHERE review_id NOT IN (SELECT review_id FROM deciding)
    UNION ALL BY NAME
    SELECT *, if(review_id IN (SELECT review_id FROM stored), 'updated', 'inserted') AS row_state
    FROM deciding WHERE change_type = 'upsert'
)
