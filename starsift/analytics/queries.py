"""Query entry points that run the analyses on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import (
    complaints,
    listings,
    products,
    ratings,
    reviewers,
    trends,
)
from starsift.analytics.co_reviews import find_co_reviewed_products
from starsift.analytics.suspicion import compute_suspicion_scores
from starsift.snapshot import TODAY, Snapshot


def product_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's title history with validity intervals."""
    return listings.build_title_history(
        Snapshot(spark, folder).table("product_listings")
    )


def product_title_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Join each curated review to its listing as of the review date, and backfill missing product titles."""
    snapshot = Snapshot(spark, folder)
    return listings.backfill_titles(
        snapshot.curated(), snapshot.table("product_listings"), TODAY
    )


def brand_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return review volume, average rating and share of negative reviews per brand."""
    snapshot = Snapshot(spark, folder)
    return listings.brand_scorecard(
        snapshot.enriched(), snapshot.table("product_listings")
    )


def product_family_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product with the pooled rating of all its variants and successor models."""
    snapshot = Snapshot(spark, folder)
    return listings.compute_family_ratings(
        snapshot.curated(), snapshot.table("product_listings")
    )


def weighted_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's top 20 products by Bayesian average, so a single five-star review cannot dominate."""
    return products.rank_by_weighted_rating(Snapshot(spark, folder).curated())


def most_helpful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's three most helpful favourable and three most helpful critical reviews."""
    return products.get_most_helpful_reviews(Snapshot(spark, folder).curated())


def verified_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's average ratings from verified and unverified purchases."""
    return products.compute_verified_rating_gap(Snapshot(spark, folder).curated())


def product_rating_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Return months in which a product's rating dropped sharply, with the top complaint theme."""
    return products.detect_rating_drops(Snapshot(spark, folder).enriched())


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of consecutive days on which a product's review volume spiked above its baseline."""
    return products.detect_review_bursts(Snapshot(spark, folder).curated())


def co_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top five co-reviewed products by shared reviewer count."""
    return find_co_reviewed_products(Snapshot(spark, folder).curated())


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return dashboard metrics for every combination of category, year and sentiment label, with subtotals."""
    return trends.dashboard_cube(Snapshot(spark, folder).enriched())


def rolling_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's rolling 7-day and 30-day ratings as a gap-filled daily series."""
    return trends.compute_rolling_ratings(Snapshot(spark, folder).curated())


def weekly_negative_theme_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly complaint trends by category and theme."""
    return trends.compute_weekly_complaints(Snapshot(spark, folder).enriched())


def rating_sentiment_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often text sentiment agrees with or contradicts the star rating."""
    return trends.compute_rating_agreement(Snapshot(spark, folder).enriched())


def product_aspect_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return sentiment per product and theme, so one review can be positive on price and negative on delivery."""
    snapshot = Snapshot(spark, folder)
    return complaints.compute_aspect_sentiment(snapshot.curated(), snapshot.lexicon)


def complaint_keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest taxonomy keywords: words typical of negative reviews that match no theme."""
    snapshot = Snapshot(spark, folder)
    return complaints.find_keyword_candidates(
        snapshot.enriched(), snapshot.table("sentiment_lexicon")
    )


def reviewer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the reviewer dimension with activity, rating and helpfulness metrics."""
    return reviewers.build_reviewer_profiles(Snapshot(spark, folder).curated())


def reviewer_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Return rings of accounts linked by posting the same long review texts."""
    return reviewers.detect_reviewer_rings(Snapshot(spark, folder).curated())


def reviewer_trust_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reviewer by agreement with the trust-weighted consensus ratings."""
    return ratings.compute_trust_scores(
        reviewers.filter_known_reviewers(Snapshot(spark, folder).curated())
    )


def bias_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return product ratings adjusted for reviewer bias."""
    return ratings.compute_adjusted_ratings(
        reviewers.filter_known_reviewers(Snapshot(spark, folder).curated())
    )


def suspicious_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every curated review for signs of being paid or fake, and include the underlying signals."""
    return compute_suspicion_scores(Snapshot(spark, folder).curated())
