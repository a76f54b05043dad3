"""Category-level dashboard metrics. Reviews are aggregated by day or week before window functions are applied."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from starsift.functions.numbers import rounded_ratio
from starsift.functions.times import week_start
from starsift.sources.scratch import checkpoint

CUBE_DIMENSIONS = ("category", "review_year", "sentiment_label")
GROUPS_PER_TASK = 500_000


def dashboard_cube(reviews: DataFrame, task_groups: int = GROUPS_PER_TASK) -> DataFrame:
    """Compute totals and exact distinct reviewer and product counts per grouping set; a null dimension means all.

    A plain cube with two distinct counts would shuffle each review up to 24 times. Instead, reviews are
    pre-aggregated by dimensions and member (a reviewer or a product), then repartitioned by member so that the
    grouping sets are expanded without another shuffle. The partition count is set to keep each task to at most
    about ``task_groups`` groups; Spark would size partitions by the much smaller unexpanded input.
    """
    dimensions = list(CUBE_DIMENSIONS)
    member_keys = ["role", "member_id"]
    measures = ("reviews", "star_rating", "helpful_votes")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    member_totals = checkpoint(
        reviews.withColumn("reviews", lit(1))
        .unpivot([*dimensions, *measures], ["user_id", "product_id"], *member_keys)
        .groupBy(*dimensions, *member_keys)
        .agg(*sum_exprs)
    )
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouping_structs = [
        struct(
            *(
                (col(name) if name in subset else lit(None)).alias(name)
                for name in dimensions
            )
        )
        for subset in grouping_sets
    ]
    num_partitions = max(
        member_totals.count() * len(grouping_sets) // task_groups + 1,
        reviews.sparkSession.sparkContext.defaultParallelism,
    )
    member_cube = (
        member_totals.repartition(num_partitions, *member_keys)
        .select(*member_keys, *measures, inline(array(*grouping_structs)))
        .groupBy(*dimensions, *member_keys)
        .agg(*sum_exprs)
    )

    is_product = col("role") == "product_id"
    review_count, rating_sum, vote_sum = (
        F.sum(when(is_product, col(name))) for name in measures
    )
    return member_cube.groupBy(*dimensions).agg(
        review_count.alias("total_reviews"),
        count_if(~is_product).alias("reviewers"),
        count_if(is_product).alias("products"),
        rounded_ratio(rating_sum, review_count).alias("avg_rating"),
        vote_sum.alias("total_helpful_votes"),
    )


def compute_rolling_ratings(
    reviews: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute rolling review counts and mean ratings for every day from a category's first review to its last."""
    daily_totals = reviews.groupBy("category", "review_date").agg(
        count("*").alias("reviews"), F.sum("star_rating").alias("stars")
    )
    next_date = lead("review_date").over(
        Window.partitionBy("category").orderBy("review_date")
    )
    has_reviews = (col("trend_date") == col("review_date")).cast("int")
    gap_filled = (
        daily_totals.withColumn(
            "last_date", coalesce(date_sub(next_date, 1), "review_date")
        )
        .withColumn(
            "day", explode(sequence(unix_date("review_date"), unix_date("last_date")))
        )
        .withColumn("trend_date", date_from_unix_date("day"))
        .withColumns(
            {
                "total_reviews": col("reviews") * has_reviews,
                "stars": col("stars") * has_reviews,
            }
        )
    )
    count_exprs, mean_exprs = [], []
    for days in window_days:
        trailing_window = (
            Window.partitionBy("category").orderBy("day").rowsBetween(1 - days, 0)
        )
        review_count = F.sum("total_reviews").over(trailing_window)
        count_exprs.append(review_count.alias(f"reviews_{days}d"))
        mean_exprs.append(
            try_divide(F.sum("stars").over(trailing_window), review_count).alias(
                f"avg_rating_{days}d"
            )
        )
    return gap_filled.select(
        "category", "trend_date", "total_reviews", *count_exprs, *mean_exprs
    )


def compute_weekly_complaints(reviews: DataFrame) -> DataFrame:
    """Compute negative review counts and rates by category, theme and ISO week, with the previous week's count."""
    weekly_counts = reviews.groupBy(
        "category", "keyword_theme", week_start("review_date").alias("week_start")
    ).agg(
        count_if(col("sentiment_label") == "negative").alias("negative_reviews"),
        count("*").alias("reviews"),
    )
    week_reviews = F.sum("reviews").over(Window.partitionBy("category", "week_start"))
    theme_window = Window.partitionBy("category", "keyword_theme").orderBy(
        unix_date("week_start")
    )
    previous_week_count = F.sum("negative_reviews").over(
        theme_window.rangeBetween(-7, -7)
    )
    metrics = {
        "week_reviews": week_reviews,
        "negative_rate": col("negative_reviews") / week_reviews,
        "previous_negative_reviews": coalesce(previous_week_count, lit(0)),
    }
    return (
        weekly_counts.withColumns(metrics).where("negative_reviews > 0").drop("reviews")
    )


def compute_rating_agreement(reviews: DataFrame) -> DataFrame:
    """Measure how often text sentiment matches or contradicts the rating, by category and star rating."""
    label = col("sentiment_label")
    rating = col("star_rating")
    expected_label = (
        when(rating <= 2, "negative").when(rating >= 4, "positive").otherwise("neutral")
    )
    opposite_label = when(rating <= 2, "positive").when(rating >= 4, "negative")
    return reviews.groupBy("category", "star_rating").agg(
        count("*").alias("total_reviews"),
        *(
            count_if(label == name).alias(f"{name}_reviews")
            for name in ("positive", "neutral", "negative")
        ),
        (count_if(label == expected_label) / count("*")).alias("agreement"),
        count_if(label == opposite_label).alias("contradictions"),
    )
