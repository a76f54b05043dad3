"""Aspect-based sentiment analysis and complaint keyword discovery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    lower,
)

from starsift.functions.numbers import rounded_mean_score
from starsift.functions.sentiment import sentiment_label
from starsift.functions.text import sentences, words
from starsift.operators.lexicon import Lexicon
from starsift.operators.ordering import top_per_group
from starsift.operators.themes import OTHER_THEME, first_theme


def compute_aspect_sentiment(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate sentence-level sentiment by product and theme, excluding sentences that match no theme."""
    themed_sentences = (
        reviews.select(
            "product_id",
            "review_id",
            explode(sentences(lower("review_text"))).alias("sentence"),
        )
        .withColumn("keyword_theme", first_theme("sentence"))
        .where(col("keyword_theme") != OTHER_THEME)
    )
    label = sentiment_label(col("sentiment_score"))
    return (
        lexicon.score(themed_sentences, "sentence")
        .groupBy("product_id", "keyword_theme")
        .agg(
            countDistinct("review_id").alias("reviews"),
            count("*").alias("sentences"),
            count_if(label == "positive").alias("positive_sentences"),
            count_if(label == "negative").alias("negative_sentences"),
            rounded_mean_score("sentiment_score").alias("avg_sentiment_score"),
        )
    )


def find_keyword_candidates(
    reviews: DataFrame,
    known_words: DataFrame,
    top_k: int = 25,
    min_reviews: int = 3,
    min_word_length: int = 4,
) -> DataFrame:
    """Return each category's words most associated with negative reviews, among reviews that match no theme.

    Words in the ``word`` column of ``known_words`` are excluded. Each word is counted once per review.
    """
    mentions = reviews.where(col("keyword_theme") == OTHER_THEME).select(
        "category",
        (col("sentiment_label") == "negative").alias("is_negative"),
        explode(array_distinct(words("review_text", min_word_length))).alias("word"),
    )
    word_counts = mentions.groupBy("category", "word").agg(
        count_if("is_negative").alias("negative_reviews"),
        count_if(~col("is_negative")).alias("other_reviews"),
    )
    candidates = (
        word_counts.where(col("negative_reviews") >= min_reviews)
        .join(known_words.select("word"), "word", "left_anti")
        .withColumn("odds", (col("negative_reviews") + 1) / (col("other_reviews") + 1))
    )
    order = [desc("odds"), desc("negative_reviews"), "word"]
    return top_per_group(candidates, ["category"], order, top_k, "word_rank").select(
        "category", "word_rank", "word", "negative_reviews", "other_reviews", "odds"
    )
