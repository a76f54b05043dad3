"""Enrich reviews with title history, brands and product families from product listing snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    isnotnull,
    lead,
    lit,
    lower,
    max_by,
    sequence,
    struct,
    trim,
    try_divide,
    unix_date,
    when,
)

from starsift.functions.numbers import rounded_ratio, sum_or_zero
from starsift.functions.times import utc_date
from starsift.operators.components import connected_components
from starsift.operators.conform import UNKNOWN
from starsift.operators.joins import lookup, union_all
from starsift.operators.ordering import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from starsift.sources.scratch import checkpoint

_PERIOD_DAYS = 64


def build_title_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 title history, with one row and validity interval per product and title version.

    Ties between snapshots with the same timestamp are resolved by the highest ``listing_id``.
    """
    keys, order = ["asin"], ["crawled_at"]
    snapshots = (
        _filter_titled_listings(listings)
        .groupBy(*keys, *order)
        .agg(max_by("title", "listing_id").alias("title"))
    )
    with_previous = with_running_aggregates(
        snapshots, keys, order, previous=max_before(struct("crawled_at", "title"))
    )
    changes = with_previous.where("NOT title <=> previous.title").drop("previous")
    versions = with_running_aggregates(
        changes,
        keys,
        order,
        earlier=sum_before(lit(1)),
        valid_to=min_after(col("crawled_at")),
    )
    return versions.selectExpr(
        "asin AS product_id",
        "CAST(earlier + 1 AS INT) AS version_no",
        "title AS product_title",
        "crawled_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def backfill_titles(reviews: DataFrame, listings: DataFrame, today: date) -> DataFrame:
    """Join each review to its listing as of the review date, and backfill missing product titles from it.

    Review dates must not be later than ``today``; curated reviews satisfy this.
    """
    periods = _build_listing_periods(listings, today)
    as_of_condition = (
        (col("product_id") == col("asin"))
        & (floor(unix_date("review_date") / _PERIOD_DAYS) == col("period"))
        & col("review_date").between(col("first_day"), col("last_day"))
    )
    has_title = ~col("product_title").isin("", UNKNOWN)
    source = (
        when(has_title, "review")
        .when(isnotnull("listing"), "listing")
        .otherwise("none")
    )
    title = coalesce(
        when(has_title, col("product_title")), "listing.title", lit(UNKNOWN)
    )
    return reviews.join(periods, as_of_condition, "left").select(
        "review_id",
        "product_id",
        "listing.listing_id",
        title.alias("product_title"),
        source.alias("title_source"),
    )


def _build_listing_periods(listings: DataFrame, today: date) -> DataFrame:
    """Return the latest listing per product and day with its validity range, once per fixed period it overlaps.

    Adding the period to the join key limits each review to at most ``_PERIOD_DAYS`` candidate listings, and
    spreads heavily reviewed products across many tasks.
    """
    daily_listings = (
        _filter_titled_listings(listings)
        .groupBy("asin", utc_date("crawled_at").alias("first_day"))
        .agg(F.max(struct("crawled_at", "listing_id", "title")).alias("listing"))
        .where(col("first_day") <= lit(today))
    )
    next_start_date = lead("first_day").over(
        Window.partitionBy("asin").orderBy("first_day")
    )
    intervals = daily_listings.withColumn(
        "last_day", coalesce(date_sub(next_start_date, 1), lit(today))
    )
    first_period, last_period = (
        floor(unix_date(day) / _PERIOD_DAYS) for day in ("first_day", "last_day")
    )
    return intervals.withColumn("period", explode(sequence(first_period, last_period)))


def brand_scorecard(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate product count, review count, average rating and negative share by each product's latest brand."""
    latest_brands = (
        listings.withColumn("brand", lower(trim("brand")))
        .where("brand != ''")
        .groupBy(col("asin").alias("product_id"))
        .agg(max_by("brand", struct("crawled_at", "listing_id")).alias("brand"))
    )
    product_stats = reviews.groupBy("product_id").agg(
        count("*").alias("reviews"),
        F.sum("star_rating").alias("stars"),
        count_if(col("sentiment_label") == "negative").alias("negatives"),
    )
    return (
        product_stats.join(latest_brands, "product_id", "left")
        .groupBy(coalesce("brand", lit(UNKNOWN)).alias("brand"))
        .agg(
            count("*").alias("products"),
            F.sum("reviews").alias("total_reviews"),
            rounded_ratio(F.sum("stars"), F.sum("reviews")).alias("avg_rating"),
            (F.sum("negatives") / F.sum("reviews")).alias("negative_share"),
        )
    )


def compute_family_ratings(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each product with its family's pooled rating. Families are connected components over ``variant_of``."""
    edges = listings.where("variant_of != ''").select("asin", "variant_of").distinct()
    product_records = union_all(
        [
            connected_components(edges).toDF("product_id", "component"),
            listings.selectExpr("asin AS product_id"),
            reviews.select("product_id", "star_rating"),
        ]
    )
    product_stats = checkpoint(
        product_records.groupBy("product_id").agg(
            coalesce(F.max("component"), "product_id").alias("component"),
            count("star_rating").alias("reviews"),
            sum_or_zero("star_rating").alias("stars"),
        )
    )
    family_stats = product_stats.groupBy("component").agg(
        F.min("product_id").alias("family_id"),
        count("*").alias("family_size"),
        F.sum("reviews").alias("family_reviews"),
        try_divide(F.sum("stars"), F.sum("reviews")).alias("family_rating"),
    )
    return lookup(
        product_stats.select("product_id", "component"), family_stats, ["component"]
    ).drop("component")


def _filter_titled_listings(listings: DataFrame) -> DataFrame:
    return listings.withColumn("title", trim("title")).where("title != ''")
