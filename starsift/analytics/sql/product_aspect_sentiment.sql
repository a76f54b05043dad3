WITH $curation,
texts AS (SELECT product_id, review_id, unnest(string_split_regex(review_text, '[.!?]')) AS text FROM curated),
scored AS (SELECT *, $text_theme AS keyword_theme FROM texts JOIN ($text_sentiment) USING (text))
SELECT product_id, keyword_theme, count(DISTINCT review_id) AS reviews, count(*) AS sentences,
       count(*) FILTER (sentiment_label = 'positive') AS positive_sentences,
       count(*) FILTER (sentiment_label = 'negative') AS negative_sentences,
       (sign(sum(millionths)) * ((2 * abs(sum(millionths)) + 100 * count(*)) // (200 * count(*))))::DOUBLE
           / 10000 AS avg_sentiment_score
FROM scored WHERE keyword_theme != 'other' GROUP BY ALL
