"""Reviewer profiles and ring detection. Anonymous reviews (empty ``user_id``) are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lower, struct, when

from starsift.functions.numbers import rounded_ratio
from starsift.functions.text import fingerprint
from starsift.operators.components import connected_components
from starsift.operators.joins import lookup
from starsift.sources.scratch import checkpoint

MIN_COPIED_TEXT_LENGTH = 100


def filter_known_reviewers(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-empty ``user_id``."""
    return reviews.where("user_id != ''")


def build_reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Compute activity, rating and helpfulness metrics per reviewer.

    The first pass uses grouping sets to aggregate each reviewer by product, by day and by category. The second
    rolls those aggregates up into a profile, so no task has to hold a reviewer's full list of reviews.
    """
    dimensions = ("product_id", "review_date", "category")
    totals = (
        filter_known_reviewers(reviews)
        .groupingSets(
            [("user_id", dimension) for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            count("*").alias("reviews"),
            F.sum("star_rating").alias("stars"),
            count_if("verified_purchase").alias("verified"),
            F.sum("helpful_votes").alias("votes"),
        )
    )
    is_category_row = isnotnull("category")
    review_count, total_stars, verified_count, total_votes = (
        F.sum(when(is_category_row, col(name)))
        for name in ("reviews", "stars", "verified", "votes")
    )
    top_category = F.min(when(is_category_row, struct(-col("reviews"), "category")))
    return totals.groupBy("user_id").agg(
        review_count.alias("total_reviews"),
        count("product_id").alias("products"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
        rounded_ratio(total_stars, review_count).alias("avg_rating"),
        (verified_count / review_count).alias("verified_share"),
        total_votes.alias("total_helpful_votes"),
        F.max(when(isnotnull("review_date"), col("reviews"))).alias(
            "busiest_day_reviews"
        ),
        top_category["category"].alias("top_category"),
    )


def detect_reviewer_rings(
    reviews: DataFrame, min_length: int = MIN_COPIED_TEXT_LENGTH
) -> DataFrame:
    """Find groups of accounts linked, directly or transitively, by posting the same long text.

    Each author of a text is linked only to the author with the smallest ``user_id``. This gives the same connected
    components as linking every pair, with one edge per author.
    """
    long_reviews = filter_known_reviewers(reviews).where(
        col("review_length") >= min_length
    )
    text_key = fingerprint(lower("review_text")).alias("text_key")
    posts = checkpoint(
        long_reviews.groupBy(text_key, "user_id").agg(count("*").alias("reviews"))
    )
    copied_texts = (
        posts.groupBy("text_key")
        .agg(F.min("user_id").alias("first_user_id"), count("*").alias("authors"))
        .where("authors > 1")
    )
    copied_posts = checkpoint(lookup(posts, copied_texts, ["text_key"], "inner"))

    members = connected_components(
        copied_posts.select("user_id", "first_user_id")
    ).toDF("user_id", "component")
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"), count("*").alias("ring_size")
    )
    shared_counts = copied_posts.groupBy("user_id").agg(
        F.sum("reviews").alias("shared_reviews")
    )
    return (
        lookup(members, rings, ["component"])
        .join(shared_counts, "user_id")
        .drop("component")
    )
