"""Distinct counts, quantiles and frequent phrases from Spark's mergeable sketches.

Each task aggregates its own rows in bounded memory, and only the sketches are shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from starsift.functions.text import phrases, words
from starsift.functions.times import month_start

# 2**14 registers: at most about 16 kB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14

# Merge per-task phrase sketches into this many intermediate sketches first, so no single task merges them all.
_MERGE_FAN_IN = 256


def reviewer_sketches(reviews: DataFrame) -> DataFrame:
    """Compute the review count and a storable HyperLogLog sketch of reviewers per category and month."""
    return reviews.groupBy(
        "category", month_start("review_date").alias("month_start")
    ).agg(
        count("*").alias("total_reviews"),
        hll_sketch_agg("user_id", _HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers over a cube of category and month. A null dimension marks a total."""
    return sketches.cube("category", "month_start").agg(
        F.sum("total_reviews").alias("total_reviews"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_reviewers"),
    )


def category_quantiles(
    reviews: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per category and measure. Each is an observed value whose rank is within ``rank_error``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = [
        percentile_approx(name, quantiles, round(1 / rank_error)).alias(name)
        for name in measures
    ]
    return (
        reviews.groupBy("category")
        .agg(count("*").alias("total_reviews"), *estimates)
        .unpivot(["category", "total_reviews"], list(measures), "measure", "values")
        .select("*", posexplode("values").alias("position", "approx_value"))
        .withColumn("percentile", lit(list(percentiles))[col("position")])
        .select("category", "measure", "percentile", "total_reviews", "approx_value")
    )


def frequent_phrases(
    reviews: DataFrame,
    ngram_size: int = 3,
    min_support: Fraction = Fraction(1, 2000),
    max_error: float = 0.0001,
) -> DataFrame:
    """Find all phrases of ``ngram_size`` words that account for at least ``min_support`` of ``total_phrases``.

    Counts are never underestimated, and are overestimated by at most ``max_error`` times the total, so phrases
    within that margin below the threshold may also be returned.
    """
    # A frequent-items sketch has an error bound of 3.5 / slots and a load factor of 0.75.
    max_tracked = int(3.5 / max_error * 0.75)
    top_k = min(max_tracked, int(1 / (min_support - max_error)) + 1)
    ngrams = reviews.select(
        explode(phrases(words("review_text"), ngram_size)).alias("phrase")
    )
    sketches = ngrams.groupBy(spark_partition_id() % _MERGE_FAN_IN).agg(
        expr(f"approx_top_k_accumulate(phrase, {max_tracked}) AS sketch"),
        count("*").alias("phrases"),
    )
    # Group by a constant because Spark cannot combine an empty set of sketches.
    combined = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("phrases").alias("total_phrases"),
    )
    estimates = combined.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (phrase, approx_count)",
        "total_phrases",
    )
    return estimates.where(
        col("approx_count") * min_support.denominator
        >= col("total_phrases") * min_support.numerator
    )
