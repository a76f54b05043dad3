"""Row-level data quality rules. Each has a name and a condition; a null condition is not a violation."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    when,
)

from starsift.functions.expressions import any_of, quoted_column
from starsift.functions.parsing import flag
from starsift.functions.sentiment import LABELS
from starsift.functions.text import is_blank
from starsift.functions.times import utc_date
from starsift.operators.joins import anti_join
from starsift.operators.lineage import Run, add_lineage

# The rejection reasons, in order of precedence.
DUPLICATE = "duplicate_review_id"
MISSING_FIELDS = "missing_critical_fields"
BAD_VALUES = "accepted_values_violation"
BAD_FLAG = "boolean_validation_failed"
FUTURE_DATE = "future_date"
NULL_CRITICAL = "null_critical_columns"

# Columns guaranteed to be non-null in published tables.
CRITICAL_COLUMNS = (
    "review_id",
    "product_id",
    "review_date",
    "category",
    "star_rating",
    "sentiment_label",
    "sentiment_score",
)


@dataclass(frozen=True, eq=False)
class Rule:
    """A named check where ``violated`` is true for failing rows. Failing a ``final`` rule skips later rules."""

    name: str
    violated: Column
    final: bool = False

    @property
    def passed(self) -> Column:
        """True for rows that do not violate the rule; never null."""
        return ~self.violated.eqNullSafe(True)


def missing_fields_rule() -> Rule:
    """Require non-null ids, a date and non-blank text. Empty-string ids pass."""
    required_cols = ("review_id", "product_id", "user_id", "review_date", "review_text")
    return Rule(
        MISSING_FIELDS,
        any_of(map(isnull, required_cols)) | is_blank(col("review_text")),
        final=True,
    )


def accepted_values_rule(available_cols: Collection[str]) -> Rule:
    """Require ratings from 1 to 5, non-negative votes and known labels. Missing columns are skipped."""
    checks = {
        "star_rating": col("star_rating").between(1, 5),
        "helpful_votes": col("helpful_votes") >= 0,
        "sentiment_label": col("sentiment_label").isin(*LABELS),
    }
    return Rule(
        BAD_VALUES,
        any_of(~check for name, check in checks.items() if name in available_cols),
    )


def boolean_rule(available_cols: Collection[str], columns: Iterable[str]) -> Rule:
    """Require ``columns`` to be null or parseable as booleans. Missing columns are skipped."""
    values = [quoted_column(name) for name in columns if name in available_cols]
    return Rule(
        BAD_FLAG, any_of(value.isNotNull() & flag(value).isNull() for value in values)
    )


def future_date_rule(today: date | None = None) -> Rule:
    """Require a review date no later than ``today``, which defaults to the UTC date when the query or batch runs."""
    max_date = utc_date(current_timestamp()) if today is None else lit(today)
    return Rule(FUTURE_DATE, col("review_date") > max_date)


def not_null_rule(available_cols: Collection[str], columns: Sequence[str] = ()) -> Rule:
    """Require ``columns`` (the critical columns by default) to be non-null. Missing columns are skipped."""
    checked_cols = [
        name for name in columns or CRITICAL_COLUMNS if name in available_cols
    ]
    return Rule(
        NULL_CRITICAL, any_of(quoted_column(name).isNull() for name in checked_cols)
    )


@lru_cache(maxsize=4)
def review_rules(today: date | None = None) -> tuple[Rule, ...]:
    """Return the rules a canonical review must pass to be curated, in order of precedence.

    Cleaning always produces a valid verified flag and scoring always produces a known label, so those
    columns need no rule here.
    """
    columns = ("star_rating", "helpful_votes")
    return (
        missing_fields_rule(),
        accepted_values_rule(columns),
        future_date_rule(today),
        not_null_rule(columns),
    )


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule a row violates, or null if it passes all of them."""
    return coalesce(*(when(rule.violated, rule.name) for rule in rules))


def all_violations(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules a row violates, in order, stopping after a violated ``final`` rule."""
    violations, should_check = [], lit(True)
    for rule in rules:
        violations.append(when(should_check & rule.violated, rule.name))
        if rule.final:
            should_check &= rule.passed
    return array_compact(array(*violations))


def filter_violations(df: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that violate the rule."""
    return df.where(rule.violated)


def split_by_rule(df: DataFrame, rule: Rule) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames. Every row appears in exactly one of them."""
    return df.where(rule.passed), filter_violations(df, rule)


def tag_rejected(df: DataFrame, reason: str, run: Run) -> DataFrame:
    """Tag rows for quarantine with a reason and the run's lineage."""
    return add_lineage(df, run).withColumn("rejection_reason", lit(reason))


def exclude_rejected(reviews_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop reviews whose id appears in ``rejected_df``. Use this to apply rejections computed elsewhere."""
    return anti_join(reviews_df, rejected_df.select("review_id").distinct())
