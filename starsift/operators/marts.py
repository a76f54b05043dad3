"""Build the six gold marts from the silver table.

All measures derive from counts and integer sums, which are partially aggregated before the shuffle, so skewed
products or categories add no extra cost. No mart reads the review text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starsift.functions.numbers import MILLION, to_millionths, rounded_ratio
from starsift.functions.sentiment import LABELS

# The published columns of the fact table, and the grains of the summaries.
FACT_COLUMNS = (
    "review_id product_id user_id review_date category star_rating helpful_votes "
    "sentiment_label sentiment_score review_length run_id"
).split()
PRODUCT_GRAIN = ("product_id", "product_title", "category")
DAILY_GRAIN = ("review_date", "category")
CATEGORY_GRAIN = ("category",)
THEME_GRAIN = ("category", "keyword_theme")

# The grains at which exact sums are stored. Every summary can be rolled up from one of them.
TOTALS = {"by_product": PRODUCT_GRAIN, "by_day": (*DAILY_GRAIN, "keyword_theme")}


@cache
def _sum_inputs() -> dict[str, Column]:
    """Return the per-review input expression for each additive measure."""
    exprs = {
        "total_reviews": lit(1),
        "stars": col("star_rating"),
        "total_helpful_votes": col("helpful_votes"),
        "sentiment": to_millionths(col("sentiment_score")),
    }
    exprs |= {
        f"{label}_review_count": col("sentiment_label").eqNullSafe(label)
        for label in LABELS
    }
    return {name: expr.cast("bigint") for name, expr in exprs.items()}


# Maps each average to its sum column and that column's scale factor.
_MEANS = {
    "avg_rating": ("stars", 1),
    "avg_helpful_votes": ("total_helpful_votes", 1),
    "avg_sentiment_score": ("sentiment", MILLION),
}


@cache
def _measure_expr(name: str) -> Column:
    """Return the expression that computes a measure from the aggregated sums."""
    if name not in _MEANS:
        return col(name)
    sum_col, scale = _MEANS[name]
    return rounded_ratio(col(sum_col), col("total_reviews") * scale).alias(name)


def summarize(reviews: DataFrame, grain: tuple[str, ...], *measures: str) -> DataFrame:
    """Aggregate curated reviews into ``measures`` at any grain. All marts share the same measure definitions."""
    required_sums = {
        "total_reviews",
        *(_MEANS[name][0] if name in _MEANS else name for name in measures),
    }
    sums = reviews.groupBy(*grain).agg(
        *(F.sum(_sum_inputs()[name]).alias(name) for name in sorted(required_sums))
    )
    return sums.select(*grain, *map(_measure_expr, measures))


def totals(
    reviews: DataFrame, grain: tuple[str, ...], weight: Column | int = 1
) -> DataFrame:
    """Compute all additive measures at ``grain``. Rows with a ``weight`` of -1 are subtracted."""
    return reviews.groupBy(*grain).agg(
        *(F.sum(expr * weight).alias(name) for name, expr in _sum_inputs().items())
    )


def roll_up_totals(sums: DataFrame, grain: tuple[str, ...]) -> DataFrame:
    """Roll up the output of :func:`totals` to the same or a coarser grain, dropping groups with no reviews left."""
    return (
        sums.groupBy(*grain)
        .agg(*(F.sum(name).alias(name) for name in _sum_inputs()))
        .where("total_reviews > 0")
    )


@dataclass(frozen=True)
class Summary:
    """A mart of ``measures`` at a ``grain``. The first measure must be a count; groups where it is zero are omitted."""

    grain: tuple[str, ...]
    measures: tuple[str, ...]

    def of_reviews(self, silver: DataFrame) -> DataFrame:
        """Build the mart from curated reviews."""
        return summarize(silver, self.grain, *self.measures).where(
            col(self.measures[0]) > 0
        )

    def of_totals(self, sums: DataFrame) -> DataFrame:
        """Build the mart from the output of :func:`totals`."""
        rolled_up = roll_up_totals(sums, self.grain).where(col(self.measures[0]) > 0)
        return rolled_up.select(*self.grain, *map(_measure_expr, self.measures))


_OVERVIEW = ("total_reviews", "avg_rating", "avg_sentiment_score")
SUMMARIES = {
    "dim_products": Summary(PRODUCT_GRAIN, _OVERVIEW),
    "daily_review_metrics": Summary(DAILY_GRAIN, (*_OVERVIEW, "total_helpful_votes")),
    "category_sentiment_summary": Summary(
        CATEGORY_GRAIN,
        (
            *_OVERVIEW,
            "positive_review_count",
            "negative_review_count",
            "neutral_review_count",
        ),
    ),
    "product_review_summary": Summary(
        PRODUCT_GRAIN,
        ("total_reviews", "avg_rating", "avg_helpful_votes", "avg_sentiment_score"),
    ),
    "negative_theme_summary": Summary(THEME_GRAIN, ("negative_review_count",)),
}


def get_summaries(totals_name: str) -> dict[str, Summary]:
    """Return the summaries derived from the given :data:`TOTALS` table."""
    by_product = totals_name == "by_product"
    return {
        name: summary
        for name, summary in SUMMARIES.items()
        if (summary.grain == PRODUCT_GRAIN) == by_product
    }


def fact_reviews(silver: DataFrame) -> DataFrame:
    """Select the keys and measures of every review, excluding the text."""
    return silver.select(*FACT_COLUMNS)


def product_review_summary(silver: DataFrame) -> DataFrame:
    """Return review counts and averages per product. A product with two titles or categories has two rows."""
    return SUMMARIES["product_review_summary"].of_reviews(silver)


def dim_products(silver: DataFrame) -> DataFrame:
    """Return the review count, average rating and average sentiment per product, title and category."""
    return SUMMARIES["dim_products"].of_reviews(silver)


def daily_review_metrics(silver: DataFrame) -> DataFrame:
    """Return review counts, averages and helpful votes per date and category. Days without reviews are omitted."""
    return SUMMARIES["daily_review_metrics"].of_reviews(silver)


def category_sentiment_summary(silver: DataFrame) -> DataFrame:
    """Return averages and sentiment label counts per category."""
    return SUMMARIES["category_sentiment_summary"].of_reviews(silver)


def negative_theme_summary(silver: DataFrame) -> DataFrame:
    """Count reviews with negative sentiment per category and theme, regardless of star rating."""
    return SUMMARIES["negative_theme_summary"].of_reviews(
        silver.where("sentiment_label = 'negative'")
    )


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "fact_reviews": fact_reviews,
    "dim_products": dim_products,
    "daily_review_metrics": daily_review_metrics,
    "category_sentiment_summary": category_sentiment_summary,
    "product_review_summary": product_review_summary,
    "negative_theme_summary": negative_theme_summary,
}

# The primary key columns of each mart.
GRAINS = {"fact_reviews": ("review_id",)} | {
    name: summary.grain for name, summary in SUMMARIES.items()
}
