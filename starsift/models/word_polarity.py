"""Learn a domain-specific sentiment lexicon from star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    when,
)

from starsift.functions.text import words
from starsift.sources.scratch import checkpoint


def learn_lexicon(
    reviews: DataFrame, min_reviews: int = 30, prior_reviews: int = 10
) -> DataFrame:
    """Build a lexicon table of words that appear in at least ``min_reviews`` reviews, with the count in ``reviews``.

    ``polarity`` is the difference between a word's mean rating and the global mean, as a percentage of the distance
    from the global mean to five stars or one star. ``prior_reviews`` pseudo-counts shrink rare words toward zero.
    """
    # Append a null word to every review so that the same aggregation also computes the global mean.
    review_words = array_append(array_distinct(words("review_text")), lit(None))
    word_stats = checkpoint(
        reviews.select(explode(review_words).alias("word"), "star_rating")
        .groupBy("word")
        .agg(count("*").alias("reviews"), avg("star_rating").alias("rating"))
        .where(isnull("word") | (col("reviews") >= min_reviews))
    )
    (global_mean,) = word_stats.where("word IS NULL").agg(F.max("rating")).first()

    lift = (
        (col("rating") - lit(global_mean))
        * col("reviews")
        / (col("reviews") + prior_reviews)
    )
    polarity = (
        when(lift > 0, ceil(100 * lift / (5 - lit(global_mean))))
        .when(lift < 0, floor(100 * lift / (lit(global_mean) - 1)))
        .otherwise(0)
    )
    return word_stats.where("word IS NOT NULL").select(
        "word",
        polarity.cast("int").alias("polarity"),
        lit(None).cast("int").alias("intensity"),
        "reviews",
    )
