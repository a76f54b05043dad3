"""Heuristic scoring of potentially paid or fake reviews.

There is no labelled training data, so the score is an interpretable combination of signals that a moderator can
check individually. It ranks reviews for inspection and is not a probability of fraud.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    countDistinct,
    datediff,
    lit,
    when,
)

from starsift.analytics.products import compute_daily_product_stats
from starsift.analytics.reviewers import MIN_COPIED_TEXT_LENGTH, filter_known_reviewers
from starsift.functions.numbers import clamp
from starsift.functions.text import fingerprint
from starsift.operators.joins import lookup
from starsift.sources.scratch import checkpoint

# Each weight is the score produced when that signal is 1 and all others are 0.
SIGNAL_WEIGHTS = {
    "copied_text": 0.6,
    "rapid_posting": 0.35,
    "product_burst": 0.3,
    "rating_outlier": 0.2,
    "one_sided_account": 0.2,
    "unverified": 0.15,
    "short_lived_account": 0.1,
}


def compute_suspicion_scores(reviews: DataFrame) -> DataFrame:
    """Return each review with its signals (0 to 1), ``suspicion_score``, and strong signals listed in ``reasons``.

    Signals are combined as independent evidence (noisy-OR): the score is one minus the product of
    ``1 - weight * signal`` over all signals.
    """
    # Short texts can match by chance. Key them by review_id, since a single shared key would be a hot key.
    is_long = col("review_length") >= MIN_COPIED_TEXT_LENGTH
    text_key = fingerprint(
        when(is_long, F.lower("review_text")).otherwise(col("review_id"))
    )
    base_cols = ["review_id", "user_id", "product_id", "review_date", "star_rating"]
    facts = checkpoint(
        reviews.select(
            *base_cols,
            "verified_purchase",
            is_long.alias("is_long"),
            text_key.alias("text_key")
        )
    )

    features = lookup(facts, _find_copied_texts(facts), ["text_key"])
    features = lookup(
        features, _compute_daily_account_features(facts), ["user_id", "review_date"]
    )
    features = lookup(
        features, _compute_daily_product_features(facts), ["product_id", "review_date"]
    )

    signals = features.select(
        *base_cols,
        *(signal.alias(name) for name, signal in _build_signal_columns().items())
    )
    score_complement = math.prod(
        1 - weight * col(name) for name, weight in SIGNAL_WEIGHTS.items()
    )
    reasons = concat_ws(",", *(when(col(name) >= 0.5, name) for name in SIGNAL_WEIGHTS))
    return signals.withColumns(
        {"suspicion_score": 1 - score_complement, "reasons": reasons}
    )


def _find_copied_texts(facts: DataFrame) -> DataFrame:
    grouped_by_text = filter_known_reviewers(facts).where("is_long").groupBy("text_key")
    return grouped_by_text.agg(countDistinct("user_id").alias("authors")).where(
        "authors > 1"
    )


def _compute_daily_product_features(facts: DataFrame) -> DataFrame:
    product_window = Window.partitionBy("product_id")
    return compute_daily_product_stats(facts).select(
        "product_id",
        "review_date",
        "is_burst",
        F.sum("reviews").over(product_window).alias("product_reviews"),
        F.sum("stars").over(product_window).alias("product_stars"),
    )


def _compute_daily_account_features(facts: DataFrame) -> DataFrame:
    daily_stats = (
        filter_known_reviewers(facts)
        .groupBy("user_id", "review_date")
        .agg(
            count("*").alias("day_reviews"),
            F.min("star_rating").alias("lowest"),
            F.max("star_rating").alias("highest"),
        )
    )
    user_window = Window.partitionBy("user_id")
    return daily_stats.select(
        "user_id",
        "review_date",
        "day_reviews",
        F.sum("day_reviews").over(user_window).alias("account_reviews"),
        datediff(
            F.max("review_date").over(user_window),
            F.min("review_date").over(user_window),
        ).alias("active_days"),
        (
            (F.min("lowest").over(user_window) == 5)
            | (F.max("highest").over(user_window) == 1)
        ).alias("always_extreme"),
    )


def _build_signal_columns() -> dict[str, Column]:
    def min_max_scale(value: Column, lower: float, upper: float) -> Column:
        return clamp(
            (coalesce(value.cast("double"), lit(lower)) - lower) / (upper - lower),
            0.0,
            1.0,
        )

    stars = col("star_rating")
    other_reviews = col("product_reviews") - 1
    leave_one_out_mean = when(
        other_reviews >= 3, (col("product_stars") - stars) / other_reviews
    )
    return {
        "copied_text": min_max_scale(col("authors"), 1, 2),
        "rapid_posting": min_max_scale(col("day_reviews"), 1, 5),
        "product_burst": min_max_scale(col("is_burst"), 0, 1),
        "rating_outlier": min_max_scale(F.abs(stars - leave_one_out_mean), 1, 3),
        "one_sided_account": min_max_scale(
            when(col("always_extreme"), col("account_reviews")), 1, 5
        ),
        "unverified": min_max_scale(~col("verified_purchase"), 0, 1),
        "short_lived_account": min_max_scale(30 - col("active_days"), 0, 30),
    }
