"""Conform raw records to the canonical review schema and clean them. All rows and extra columns are preserved."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    month,
    trim,
    try_divide,
    weekofyear,
    year,
)

from starsift.functions.parsing import content_id, flag, month_day_year, whole_number
from starsift.functions.text import normalize_whitespace
from starsift.operators.gates import require_columns

# The raw columns that identify a review, in the order in which they are hashed.
ID_COLUMNS = ("reviewer_id", "asin", "unix_review_time", "review_text")
REQUIRED_COLUMNS = (
    "reviewer_id",
    "asin",
    "review_text",
    "review_time",
    "unix_review_time",
    "overall",
)
OPTIONAL_COLUMNS = {
    "summary": "string",
    "helpful": "array<bigint>",
    "verified": "string",
    "title": "string",
    "category": "string",
}
RENAMED_COLUMNS = {
    "reviewer_id": "user_id",
    "asin": "product_id",
    "summary": "review_title",
}
UNKNOWN = "unknown"


def canonicalize(records: DataFrame, category: str | None = None) -> DataFrame:
    """Add ``review_id``, apply canonical column names, and parse the rating, vote count and date.

    The id hashes the raw text, so it is stable across loads. ``category``, if given, overrides the source
    category. The raw fields are retained after parsing, for auditing and repair.
    """
    require_columns(records, REQUIRED_COLUMNS)
    records = _with_optional_columns(records, *OPTIONAL_COLUMNS)
    if category is not None:
        records = records.withColumn("category", lit(category))
    return records.withColumns(_build_canonical_columns()).withColumnsRenamed(
        RENAMED_COLUMNS
    )


def clean_attributes(reviews: DataFrame) -> DataFrame:
    """Normalize titles, category and the verified flag, and add the title length and date parts."""
    return _with_optional_columns(reviews, "verified").withColumns(
        _build_attribute_columns()
    )


def clean_body(reviews: DataFrame) -> DataFrame:
    """Normalize whitespace in ``review_text``, and add its length and the helpful votes per character."""
    for columns in _build_body_cleaning_steps():
        reviews = reviews.withColumns(columns)
    return reviews


def clean(reviews: DataFrame) -> DataFrame:
    """Clean canonical reviews. This operation is idempotent."""
    return clean_body(clean_attributes(reviews))


def _with_optional_columns(df: DataFrame, *names: str) -> DataFrame:
    existing = set(df.columns)
    missing = {
        name: lit(None).cast(OPTIONAL_COLUMNS[name])
        for name in names
        if name not in existing
    }
    return df.withColumns(missing) if missing else df


@cache
def _build_canonical_columns() -> dict[str, Column]:
    return {
        "review_id": content_id(*ID_COLUMNS),
        "star_rating": whole_number(col("overall")),
        "helpful_votes": coalesce(whole_number(get("helpful", 0)), lit(0)),
        "review_date": month_day_year(col("review_time")),
        "product_title": coalesce("title", lit(UNKNOWN)),
    }


@cache
def _build_attribute_columns() -> dict[str, Column]:
    def trim_or_default(column: str, default: str) -> Column:
        return coalesce(trim(column), lit(default))

    review_title = trim_or_default("review_title", "")
    review_date = col("review_date").try_cast("date")
    return {
        "review_title": review_title,
        "product_title": trim_or_default("product_title", UNKNOWN),
        "category": lower(trim_or_default("category", UNKNOWN)),
        "verified_purchase": coalesce(flag(col("verified")), lit(False)),
        "title_length": length(review_title),
        "review_date": review_date,
        "review_year": year(review_date),
        "review_month": month(review_date),
        "review_week": weekofyear(review_date),
    }


@cache
def _build_body_cleaning_steps() -> tuple[dict[str, Column], ...]:
    return (
        {"review_text": normalize_whitespace(col("review_text"))},
        {"review_length": length("review_text")},
        {
            "helpful_vote_ratio": coalesce(
                try_divide("helpful_votes", "review_length"), lit(0.0)
            )
        },
    )
