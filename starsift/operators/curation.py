"""Split raw records into curated reviews and rejected rows.

Each record is classified once, by a single projection that sets ``rejection_reason``. Silver and quarantine are
complementary filters on the same table, so every record ends up in exactly one of them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, posexplode, when

from starsift.functions.sentiment import sentiment_label
from starsift.operators.conform import canonicalize, clean_attributes, clean_body
from starsift.operators.dedupe import (
    keep_latest,
    mark_latest,
    mark_latest_low_shuffle,
    rank_key,
)
from starsift.operators.lexicon import Lexicon
from starsift.operators.rules import (
    DUPLICATE,
    MISSING_FIELDS,
    all_violations,
    first_violation,
    review_rules,
)
from starsift.operators.themes import tag_theme

ENRICHMENT_COLUMNS = ("sentiment_score", "sentiment_label", "keyword_theme")


def screen(
    records: DataFrame, today: date | None = None, category: str | None = None
) -> DataFrame:
    """Canonicalize and clean raw records, and set ``rejection_reason`` to the first rule each one violates.

    The rules run before the body is cleaned, so queries that do not select the text skip cleaning it.
    """
    reviews = clean_attributes(canonicalize(records, category))
    return clean_body(
        reviews.withColumn("rejection_reason", first_violation(review_rules(today)))
    )


def score_sentiment(
    df: DataFrame, lexicon: Lexicon, text_col: str = "review_text"
) -> DataFrame:
    """Add ``sentiment_score`` and ``sentiment_label`` to any DataFrame with a text column."""
    return lexicon.score(df, text_col).withColumn(
        "sentiment_label", sentiment_label(col("sentiment_score"))
    )


def enrich(df: DataFrame, lexicon: Lexicon, text_col: str = "review_text") -> DataFrame:
    """Add ``sentiment_score``, ``sentiment_label`` and ``keyword_theme`` to any DataFrame with a text column."""
    return tag_theme(score_sentiment(df, lexicon, text_col), text_col)


def curated(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection reason."""
    return df.where("rejection_reason IS NULL").drop("rejection_reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason."""
    return df.where("rejection_reason IS NOT NULL")


def is_duplicate() -> Column:
    """Return a predicate that matches rows classified as duplicates."""
    return col("rejection_reason").eqNullSafe(DUPLICATE)


def filter_curated(screened: DataFrame) -> DataFrame:
    """Deduplicate, then return the valid rows. If the latest record is invalid, no valid duplicate replaces it."""
    return curated(keep_latest(screened))


def classify(
    screened: DataFrame, lexicon: Lexicon | None = None, low_shuffle: bool = False
) -> DataFrame:
    """Set the final ``rejection_reason`` on all screened rows. It is null only for a review's latest record, if valid.

    If a lexicon is given, the rows are also enriched. ``low_shuffle`` uses extra scans to shuffle only duplicated ids.
    """
    reason = when(col("kept"), col("rejection_reason")).otherwise(DUPLICATE)
    marked = mark_latest_low_shuffle(screened) if low_shuffle else mark_latest(screened)
    classified = marked.withColumn("rejection_reason", reason).drop("kept")
    return classified if lexicon is None else enrich_eligible(classified, lexicon)


def enrich_eligible(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Enrich classified rows, leaving the enrichment columns null for duplicates and rows missing critical fields."""
    is_ineligible = col("rejection_reason").isin(DUPLICATE, MISSING_FIELDS)
    df = df.withColumn("_text", when(is_ineligible, None).otherwise(col("review_text")))
    return _nullify_enrichment(enrich(df, lexicon, "_text"), is_ineligible).drop(
        "_text"
    )


def mark_as_duplicate(df: DataFrame, condition: Column) -> DataFrame:
    """Reclassify the rows that match ``condition`` as duplicates and set their enrichment columns to null."""
    reason = when(condition, DUPLICATE).otherwise(col("rejection_reason"))
    return _nullify_enrichment(df, condition).withColumn("rejection_reason", reason)


def list_violations(records: DataFrame, today: date) -> DataFrame:
    """Return one row per deduplicated review and violated rule. ``is_first`` marks the quarantine reason."""
    reviews = clean_attributes(canonicalize(records))
    deduped = keep_latest(
        reviews.withColumn("broken", all_violations(review_rules(today)))
    )
    violations = deduped.select(
        "review_id", posexplode("broken").alias("position", "rule_name")
    )
    return violations.selectExpr("review_id", "rule_name", "position = 0 AS is_first")


def rejection_counts(screened: DataFrame) -> DataFrame:
    """Return the ``row_count`` per reason that :func:`classify` would assign, in one scan with no window function."""
    reviews = screened.groupBy("review_id").agg(
        count("*").alias("copies"),
        min_by("rejection_reason", rank_key()).alias("verdict"),
    )
    reasons = reviews.selectExpr(
        f"stack(2, verdict, 1L, '{DUPLICATE}', copies - 1) AS (rejection_reason, records)"
    )
    return (
        filter_rejected(reasons)
        .where("records > 0")
        .groupBy("rejection_reason")
        .agg(F.sum("records").alias("row_count"))
    )


def _nullify_enrichment(df: DataFrame, condition: Column) -> DataFrame:
    existing = [name for name in ENRICHMENT_COLUMNS if name in df.columns]
    return df.withColumns(
        {name: when(condition, None).otherwise(col(name)) for name in existing}
    )
