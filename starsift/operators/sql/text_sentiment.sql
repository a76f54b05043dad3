-- The sentiment of every distinct value in the column "text" of "texts".
WITH tokenized AS (
    SELECT md5(text) AS text_key, regexp_extract_all(lower(text), '[a-z]+(?:''[a-z]+)?|[.!?,;]') AS tokens
    FROM (SELECT DISTINCT text FROM texts)
),
in_context AS (
    SELECT text_key, token,
           lag(token, 1, '') OVER reading AS one_before,
           lag(token, 2, '') OVER reading AS two_before
    FROM (SELECT text_key, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenized)
    WINDOW reading AS (PARTITION BY text_key ORDER BY place)
),
opinions AS (
    SELECT text_key,
           greatest(-10000, least(10000, hit.polarity::BIGINT * coalesce(modifier.intensity, 100)))
           * CASE WHEN regexp_full_match(one_before, 'not|no|never|.*n''t') THEN -50
                  WHEN regexp_full_match(two_before, 'not|no|never|.*n''t')
                       AND modifier.intensity IS NOT NULL THEN -50
                  ELSE 100 END AS millionths
    FROM in_context
    JOIN sentiment_lexicon hit ON hit.word = token AND hit.polarity IS NOT NULL
    LEFT JOIN sentiment_lexicon modifier ON modifier.word = one_before
),
means AS (
    SELECT text_key, sign(sum(millionths)) * (abs(sum(millionths)) // count(*)) AS mean
    FROM opinions GROUP BY text_key
)
SELECT text,
       coalesce(mean, 0)::BIGINT AS millionths,
       millionths::DOUBLE / 1000000 AS sentiment_score,
       CASE WHEN mean > 100000 THEN 'positive' WHEN mean < -100000 THEN 'negative' ELSE 'neutral' END
           AS sentiment_label
FROM (SELECT DISTINCT text FROM texts) LEFT JOIN means ON text_key = md5(text)
