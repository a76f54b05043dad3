"""Sketch-based approximate queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import countDistinct

from starsift.analytics.reviewers import filter_known_reviewers
from starsift.operators.conform import canonicalize
from starsift.sketches.membership import IdBloomFilter
from starsift.sketches.summaries import (
    category_quantiles,
    estimate_distinct_reviewers,
    frequent_phrases,
    reviewer_sketches,
)
from starsift.snapshot import Snapshot


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct reviewers by category and month, with totals, from stored monthly sketches."""
    snapshot = Snapshot(spark, folder)
    sketches = reviewer_sketches(filter_known_reviewers(snapshot.curated()))
    return estimate_distinct_reviewers(
        snapshot.new_table("reviewer-sketches").overwrite(sketches)
    )


def approx_review_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p25, p50, p90 and p99 of review length and helpful votes per category."""
    reviews = Snapshot(spark, folder).curated()
    return category_quantiles(
        reviews, ["review_length", "helpful_votes"], [25, 50, 90, 99]
    )


def approx_frequent_complaint_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent three-word phrases in one- and two-star reviews."""
    return frequent_phrases(Snapshot(spark, folder).curated().where("star_rating <= 2"))


def approx_known_id_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Flag reviews in the change feed as definitely new or possibly seen before, using a stored Bloom filter."""
    snapshot = Snapshot(spark, folder)
    bloom_filter = IdBloomFilter(snapshot.new_table("known-ids"))
    bloom_filter.build(canonicalize(snapshot.raw))
    changes = canonicalize(snapshot.table("review_changes"))
    return bloom_filter.screen(
        changes.groupBy("review_id").agg(countDistinct("change_id").alias("changes"))
    )
