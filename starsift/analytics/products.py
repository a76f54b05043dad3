"""Product rankings and anomaly detection.

Window functions run over daily or monthly aggregates rather than individual reviews, so window partition size
is bounded by the date range, even for the most reviewed product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    month,
    struct,
    unix_date,
    when,
    year,
)

from starsift.functions.numbers import (
    TEN_THOUSAND,
    rounded_ratio,
    ratio_to_ten_thousandths,
)
from starsift.functions.times import month_start
from starsift.operators.joins import lookup
from starsift.operators.ordering import top_per_group


def rank_by_weighted_rating(
    reviews: DataFrame, top_k: int = 20, prior_reviews: int = 10
) -> DataFrame:
    """Rank each category's top products by Bayesian average, adding ``prior_reviews`` reviews at the category mean."""
    product_stats = reviews.groupBy("category", "product_id").agg(
        count("*").alias("total_reviews"), F.sum("star_rating").alias("stars")
    )
    category_means = product_stats.groupBy("category").agg(
        ratio_to_ten_thousandths(F.sum("stars"), F.sum("total_reviews")).alias(
            "category_mean"
        )
    )
    weighted_rating = rounded_ratio(
        col("stars") * TEN_THOUSAND + col("category_mean") * prior_reviews,
        (col("total_reviews") + prior_reviews) * TEN_THOUSAND,
    )
    rated_products = lookup(product_stats, category_means, ["category"]).withColumn(
        "weighted_rating", weighted_rating
    )
    order = [desc("weighted_rating"), desc("total_reviews"), "product_id"]
    return top_per_group(
        rated_products, ["category"], order, top_k, "category_rank"
    ).select(
        "category", "category_rank", "product_id", "total_reviews", "weighted_rating"
    )


def get_most_helpful_reviews(reviews: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each product's most helpful favourable (4 or 5 stars) and critical reviews."""
    with_stance = reviews.withColumn(
        "stance", when(col("star_rating") >= 4, "favourable").otherwise("critical")
    )
    order = [desc("helpful_votes"), desc("review_date"), "review_id"]
    return top_per_group(
        with_stance, ["product_id", "stance"], order, top_k, "helpful_rank"
    ).select(
        "product_id",
        "stance",
        "helpful_rank",
        "review_id",
        "star_rating",
        "helpful_votes",
        "review_title",
    )


def compute_verified_rating_gap(reviews: DataFrame) -> DataFrame:
    """Compute each product's average verified and unverified ratings, and the gap (unverified minus verified)."""
    is_verified = col("verified_purchase")
    stars = col("star_rating")
    product_stats = reviews.groupBy("product_id").agg(
        count_if(is_verified).alias("verified_reviews"),
        count_if(~is_verified).alias("unverified_reviews"),
        avg(when(is_verified, stars)).alias("verified_rating"),
        avg(when(~is_verified, stars)).alias("unverified_rating"),
    )
    return product_stats.withColumn(
        "rating_gap", col("unverified_rating") - col("verified_rating")
    )


def detect_rating_drops(
    reviews: DataFrame,
    baseline_months: int = 6,
    min_month_reviews: int = 3,
    min_baseline_reviews: int = 5,
) -> DataFrame:
    """Find months when a product rated at least one star below its trailing baseline, with the top complaint theme."""
    theme_stats = reviews.groupBy(
        "product_id", month_start("review_date").alias("month_start"), "keyword_theme"
    ).agg(
        count("*").alias("reviews"),
        F.sum("star_rating").alias("stars"),
        count_if(col("sentiment_label") == "negative").alias("complaints"),
    )
    complaints = col("complaints")
    monthly_stats = theme_stats.groupBy("product_id", "month_start").agg(
        F.sum("reviews").alias("month_reviews"),
        F.sum("stars").alias("month_stars"),
        F.min(when(complaints > 0, struct(-complaints, "keyword_theme")))[
            "keyword_theme"
        ].alias("top_theme"),
    )
    month_index = year("month_start") * 12 + month("month_start")
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy(month_index)
        .rangeBetween(-baseline_months, -1)
    )
    with_baseline = monthly_stats.withColumns(
        {
            "baseline_reviews": F.sum("month_reviews").over(baseline_window),
            "baseline_stars": F.sum("month_stars").over(baseline_window),
        }
    )
    # Compare the two means by cross-multiplying to avoid rounding errors.
    month_reviews, baseline_reviews = (
        col(name).cast("decimal(18,0)")
        for name in ("month_reviews", "baseline_reviews")
    )
    is_rating_drop = (col("month_stars") + month_reviews) * baseline_reviews <= col(
        "baseline_stars"
    ) * month_reviews
    drops = with_baseline.where(
        (month_reviews >= min_month_reviews)
        & (baseline_reviews >= min_baseline_reviews)
        & is_rating_drop
    )
    return drops.selectExpr(
        "product_id",
        "month_start",
        "month_reviews",
        "month_stars / month_reviews AS month_rating",
        "baseline_reviews",
        "baseline_stars / baseline_reviews AS baseline_rating",
        "top_theme",
    )


def compute_daily_product_stats(
    reviews: DataFrame,
    baseline_days: int = 28,
    burst_factor: int = 5,
    min_reviews: int = 3,
) -> DataFrame:
    """Compute daily product totals; ``is_burst`` flags volume of at least ``burst_factor`` times the trailing mean."""
    daily_stats = reviews.groupBy("product_id", "review_date").agg(
        count("*").alias("reviews"),
        F.sum("star_rating").alias("stars"),
        count_if(~col("verified_purchase")).alias("unverified"),
    )
    product_window = Window.partitionBy("product_id").orderBy(unix_date("review_date"))
    baseline = coalesce(
        F.sum("reviews").over(product_window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    review_count = col("reviews")
    is_burst = (review_count >= min_reviews) & (
        review_count * baseline_days >= col("baseline") * burst_factor
    )
    return daily_stats.withColumn("baseline", baseline).withColumn("is_burst", is_burst)


def detect_review_bursts(reviews: DataFrame) -> DataFrame:
    """Group each product's consecutive burst days into runs, with their average rating and unverified share."""
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("review_date")
    )
    return (
        compute_daily_product_stats(reviews)
        .where("is_burst")
        .withColumn("run", unix_date("review_date") - row_number)
        .groupBy("product_id", "run")
        .agg(
            F.min("review_date").alias("start_date"),
            F.max("review_date").alias("end_date"),
            F.sum("reviews").alias("total_reviews"),
            (F.sum("stars") / F.sum("reviews")).alias("avg_rating"),
            (F.sum("unverified") / F.sum("reviews")).alias("unverified_share"),
        )
        .drop("run")
    )
