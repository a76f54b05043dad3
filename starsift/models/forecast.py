"""Review volume forecasts, used as a baseline for detecting drops and spikes in the feed.

A forecast is the product of the category's recent weekly level, its day-of-week share, and a seasonal factor from
the same weeks in earlier years across all categories. Day-of-week shares and seasonality are estimated from the
full history, with exponential decay applied to older reviews.
"""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    zeroifnull,
)

from starsift.functions.numbers import sum_or_zero
from starsift.sources.scratch import checkpoint

_LEVEL_DAYS = 56
_YEAR_DAYS = 365.25
_HALF_LIFE_WEEKS = 104

# Pseudo-count that smooths estimates from sparse data towards the overall pattern.
_PRIOR_REVIEWS = 500


def forecast_volume(reviews: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast daily review counts per category for ``days`` days from ``start``, using only earlier reviews.

    Observed counts within the forecast horizon are returned as ``actual_reviews``.
    """
    day, count = col("day"), col("count")
    daily_counts = checkpoint(
        reviews.groupBy(
            "category", datediff("review_date", lit(start)).alias("day")
        ).count()
    )
    history = daily_counts.where(day < 0)
    # Safe to collect: there is one row per day regardless of table size.
    daily_totals = Counter(dict(history.groupBy("day").sum("count").collect()))

    def decayed_sum(condition: Column) -> Column:
        """Sum decay-weighted counts of matching rows, using decimals so the result is independent of row order."""
        decayed_count = (count * F.pow(2, floor(day / 7) / _HALF_LIFE_WEEKS)).cast(
            "decimal(28,9)"
        )
        return sum_or_zero(when(condition, decayed_count)).cast("double")

    recent_count = sum_or_zero(when(day >= -_LEVEL_DAYS, count))
    observed_days = least(greatest(-F.min(day), lit(7)), lit(_LEVEL_DAYS))
    weekday_shares = [
        (decayed_sum(pmod(day, lit(7)) == weekday) + _PRIOR_REVIEWS * prior)
        / (decayed_sum(day < 0) + _PRIOR_REVIEWS)
        for weekday, prior in enumerate(_compute_weekday_shares(daily_totals))
    ]
    category_stats = history.groupBy("category").agg(
        (recent_count * 7 / observed_days).alias("level"),
        array(*weekday_shares).alias("shares"),
    )
    seasonal_factors = lit(
        [_compute_seasonal_factor(daily_totals, horizon) for horizon in range(days)]
    )
    return (
        category_stats.select("*", posexplode(seasonal_factors).alias("day", "season"))
        .join(daily_counts.where(day.between(0, days - 1)), ["category", "day"], "left")
        .select(
            "category",
            date_add(lit(start), day).alias("forecast_date"),
            zeroifnull(count).alias("actual_reviews"),
            expr("level * shares[day % 7] * season AS forecast_reviews"),
        )
    )


def _compute_decay_weight(day: int) -> float:
    """Return the exponential decay weight, held constant within each week to avoid day-of-week bias."""
    return 2 ** (day // 7 / _HALF_LIFE_WEEKS)


def _compute_weekday_shares(daily_totals: Counter) -> list[float]:
    counts = [1.0] * 7
    for day, count in sorted(daily_totals.items()):
        counts[day % 7] += count * _compute_decay_weight(day)
    return [count / sum(counts) for count in counts]


def _compute_seasonal_factor(daily_totals: Counter, horizon: int) -> float:
    """Estimate the ratio of volume in the week around the forecast day to the weekly level before the start date.

    Uses all earlier years in which the feed had data for every week of the baseline window.
    """
    observed = expected = _PRIOR_REVIEWS
    for years_ago in sorted({int(-day // _YEAR_DAYS) for day in daily_totals} - {0}):
        start = -round(years_ago * _YEAR_DAYS)
        weekly_totals = [
            sum(daily_totals[day + n] for n in range(7))
            for day in range(start - _LEVEL_DAYS, start, 7)
        ]
        if all(weekly_totals):
            observed += _compute_decay_weight(start) * sum(
                daily_totals[start + horizon + n] for n in range(-3, 4)
            )
            expected += (
                _compute_decay_weight(start) * sum(weekly_totals) / len(weekly_totals)
            )
    return observed / expected
