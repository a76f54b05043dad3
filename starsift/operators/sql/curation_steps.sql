-- From "raw_reviews" to the curated and enriched reviews, one step per table expression.
cleaned AS (
    SELECT sha256(concat_ws('||', reviewer_id, asin, unix_review_time, r.review_text)) AS review_id,
           reviewer_id AS user_id,
           asin AS product_id,
           try_cast(trunc(overall) AS INTEGER) AS star_rating,
           coalesce(try_cast(helpful[1] AS INTEGER), 0) AS helpful_votes,
           CASE WHEN regexp_full_match(review_time, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                     AND NOT ends_with(review_time, '0000')
                THEN try_strptime(review_time, '%m %d, %Y')::DATE END AS review_date,
           trim(regexp_replace(coalesce(r.review_text, ''), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS text,
           trim(coalesce(summary, ''), ' ') AS review_title,
           trim(coalesce(title, 'unknown'), ' ') AS product_title,
           lower(trim(coalesce(r.category, 'unknown'), ' ')) AS category,
           lower(regexp_replace(verified, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+\z', '', 'g')) AS verified_word,
           r.* EXCLUDE (reviewer_id, asin, review_text, category)
    FROM raw_reviews r
),
tested AS (
    SELECT *,
           text AS review_text,
           coalesce(verified_word IN ('true', 't', 'yes', 'y', '1'), false) AS verified_purchase,
           length(text)::INTEGER AS review_length,
           length(review_title)::INTEGER AS title_length,
           year(review_date)::INTEGER AS review_year,
           month(review_date)::INTEGER AS review_month,
           weekofyear(review_date)::INTEGER AS review_week,
           CASE WHEN text = '' THEN 0 ELSE helpful_votes::DOUBLE / length(text) END AS helpful_vote_ratio,
           $text_theme AS keyword_theme,
           CASE WHEN user_id IS NULL OR product_id IS NULL OR review_date IS NULL OR text = ''
                THEN ['missing_critical_fields']
                ELSE if(star_rating NOT BETWEEN 1 AND 5 OR helpful_votes < 0, ['accepted_values_violation'], [])
                     || if(review_date > DATE '2025-01-01', ['future_date'], [])
                     || if(star_rating IS NULL, ['null_critical_columns'], []) END AS broken_rules,
           broken_rules[1] AS first_broken_rule
    FROM cleaned
),
ranked AS (
    SELECT *, row_number() OVER (
                  PARTITION BY review_id
                  ORDER BY review_date DESC NULLS LAST, helpful_votes DESC, star_rating DESC NULLS LAST,
                           review_title, product_title, category, verified_purchase,
                           user_id NULLS FIRST, product_id NULLS FIRST) = 1 AS kept
    FROM tested
),
curated AS (SELECT * FROM ranked WHERE kept AND first_broken_rule IS NULL),
quarantined AS (
    SELECT *, if(kept, first_broken_rule, 'duplicate_review_id') AS rejection_reason
    FROM ranked WHERE rejection_reason IS NOT NULL
),
sentiments AS (WITH texts AS (SELECT text FROM tested) SELECT * FROM ($text_sentiment)),
enriched AS (SELECT * FROM curated JOIN sentiments USING (text))
