WITH $curation,
mentions AS (
    SELECT DISTINCT review_id, category, sentiment_label,
           unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS word
    FROM enriched WHERE keyword_theme = 'other'
),
counts AS (
    SELECT category, word,
           count(*) FILTER (sentiment_label = 'negative') AS negative_reviews,
           count(*) FILTER (sentiment_label != 'negative') AS other_reviews,
           (negative_reviews + 1)::DOUBLE / (other_reviews + 1) AS odds
    FROM mentions WHERE length(word) >= 4 AND word NOT IN (SELECT word FROM sentiment_lexicon)
    GROUP BY category, word HAVING negative_reviews >= 3
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY odds DESC, negative_reviews DESC, word)::INTEGER AS word_rank,
       word, negative_reviews, other_reviews, odds
FROM counts QUALIFY word_rank <= 25
