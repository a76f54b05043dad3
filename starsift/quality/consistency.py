"""Cross-row, cross-field and cross-table consistency checks for issues that single-value rules cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    lower,
    month,
    struct,
    unix_date,
    when,
    year,
)

from starsift.functions.text import fingerprint
from starsift.functions.times import SECONDS_PER_DAY, month_start
from starsift.operators.joins import lookup
from starsift.sources.scratch import checkpoint

STARS = (1, 2, 3, 4, 5)

# The conventional population stability index (PSI) threshold for notable drift, and the 99.9th percentile of the
# chi-squared distribution with four degrees of freedom, which the scaled PSI follows when there is no drift.
DRIFT_THRESHOLD = 0.1
CHI_SQUARE_CRITICAL_VALUE = 18.467


def find_reposts(reviews: DataFrame) -> DataFrame:
    """Find curated reviews that duplicate an earlier review by the same user for the same product.

    The review ID depends on the raw text and epoch timestamp, so a review reposted on another day, or with
    different whitespace or case, survives deduplication and is double-counted in every mart.
    """
    key_cols = ["user_id", "product_id", "text_key"]
    keyed = reviews.where("user_id != ''").withColumn(
        "text_key", fingerprint(lower("review_text"))
    )
    posts = checkpoint(
        keyed.select(*key_cols, "review_id", "review_date", "star_rating")
    )
    originals = (
        posts.groupBy(*key_cols)
        .agg(
            F.min(struct("review_date", "review_id", "star_rating")).alias("first"),
            count("*").alias("posts"),
        )
        .where("posts > 1")
    )
    reposts = lookup(posts, originals, key_cols, "inner").where(
        "review_id != first.review_id"
    )
    return reposts.selectExpr(
        "review_id",
        "first.review_id AS original_review_id",
        "user_id",
        "product_id",
        "datediff(review_date, first.review_date) AS days_later",
        "star_rating - first.star_rating AS rating_change",
    )


def find_date_conflicts(reviews: DataFrame) -> DataFrame:
    """Find reviews whose ``unix_review_time`` does not match their ``review_date``.

    ``conflict`` is ``epoch_missing`` for null or 0, ``milliseconds`` if the epoch matches when read in that unit,
    and ``other_day`` otherwise. For ``other_day``, ``days_apart`` is the epoch date minus ``review_date``.
    """
    epoch = col("unix_review_time")
    review_day = unix_date("review_date")
    days_apart = floor(epoch / SECONDS_PER_DAY) - review_day
    conflict = (
        when(epoch.isNull() | (epoch == 0), "epoch_missing")
        .when(days_apart == 0, None)
        .when(floor(epoch / (1000 * SECONDS_PER_DAY)) == review_day, "milliseconds")
        .otherwise("other_day")
    )
    conflicts = reviews.select(
        "review_id", "review_date", "unix_review_time", conflict.alias("conflict")
    )
    conflicts = conflicts.where("conflict IS NOT NULL")
    return conflicts.withColumn(
        "days_apart", when(col("conflict") == "other_day", days_apart)
    )


def unlisted_products(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the review count and date range for each product that has reviews but no listing."""
    products = reviews.groupBy("product_id").agg(
        count("*").alias("total_reviews"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )
    return products.join(
        listings.selectExpr("asin AS product_id").distinct(), "product_id", "left_anti"
    )


def rating_drift(reviews: DataFrame, baseline_months: int = 12) -> DataFrame:
    """Compute the PSI of each category's monthly rating distribution against a trailing baseline.

    This detects a changed rating scale or a missing source even when every review is valid. ``drifted`` is true
    when ``stability_index`` exceeds ``DRIFT_THRESHOLD`` and is statistically significant for the sample sizes.
    """
    monthly_counts = reviews.groupBy(
        "category", month_start("review_date").alias("month_start")
    ).agg(
        count("*").alias("month_reviews"),
        *(
            count_if(col("star_rating") == stars).alias(f"with_{stars}")
            for stars in STARS
        ),
    )
    month_number = year("month_start") * 12 + month("month_start")
    baseline_window = (
        Window.partitionBy("category")
        .orderBy(month_number)
        .rangeBetween(-baseline_months, -1)
    )
    month_count = col("month_reviews")
    baseline_count = col("baseline_reviews")

    # Additive smoothing (0.5 per count) keeps the logarithm finite for ratings with no reviews.
    psi = lit(0.0)
    for stars in STARS:
        month_share = (col(f"with_{stars}") + 0.5) / (month_count + len(STARS) / 2)
        baseline_share = (F.sum(f"with_{stars}").over(baseline_window) + 0.5) / (
            baseline_count + len(STARS) / 2
        )
        psi += (month_share - baseline_share) * log(month_share / baseline_share)
    monthly_psi = (
        monthly_counts.withColumn(
            "baseline_reviews", F.sum(month_count).over(baseline_window)
        )
        .select(
            "category",
            "month_start",
            month_count,
            baseline_count,
            psi.alias("stability_index"),
        )
        .where(baseline_count.isNotNull())
    )
    threshold = greatest(
        lit(DRIFT_THRESHOLD),
        CHI_SQUARE_CRITICAL_VALUE * (1 / month_count + 1 / baseline_count),
    )
    return monthly_psi.withColumn("drifted", col("stability_index") > threshold)
