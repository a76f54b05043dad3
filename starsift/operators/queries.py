"""Queries that run each curation step and build each mart from a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from starsift.operators import gates, marts, rules
from starsift.operators.conform import canonicalize, clean
from starsift.operators.curation import (
    enrich,
    filter_curated,
    list_violations,
    filter_rejected,
    rejection_counts,
)
from starsift.operators.dedupe import duplicate_ids, mark_latest
from starsift.operators.lineage import add_lineage
from starsift.operators.themes import apply_taxonomy, tag_theme
from starsift.snapshot import RUN, TODAY, Snapshot
from starsift.sources.tables import ensure_parallelism


def canonical_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return raw records with canonical column names, a review id, and a typed rating, vote count and date."""
    return canonicalize(Snapshot(spark, snapshot_dir).raw).select(
        "review_id",
        "user_id",
        "product_id",
        "star_rating",
        "helpful_votes",
        "review_date",
    )


def clean_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each record's normalized text, labels and verified flag, with lengths, date parts and vote ratio."""
    columns = (
        "review_id review_text review_title product_title category verified_purchase review_length "
        "title_length review_year review_month review_week helpful_vote_ratio"
    )
    return _load_cleaned_reviews(spark, snapshot_dir).select(*columns.split())


def dedupe_latest_copy(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return all records, with ``kept`` flagging the one per review that deduplication retains."""
    columns = (
        "review_id kept review_date helpful_votes star_rating review_title product_title category "
        "verified_purchase"
    )
    return mark_latest(_load_cleaned_reviews(spark, snapshot_dir)).select(
        *columns.split()
    )


def duplicate_review_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the review ids that appear more than once in the feed."""
    return duplicate_ids(canonicalize(Snapshot(spark, snapshot_dir).raw))


def rule_violations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return all rule violations for each deduplicated review; ``is_first`` flags the quarantine reason."""
    return list_violations(Snapshot(spark, snapshot_dir).raw, TODAY)


def boolean_flag_violations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return records with invalid boolean flags, checked before cleaning coerces them to false."""
    records_df = canonicalize(Snapshot(spark, snapshot_dir).raw)
    rule = rules.boolean_rule(records_df.columns, ["verified", "gift_order"])
    return rules.filter_violations(records_df, rule).select(
        "review_id", "source_file", "verified"
    )


def valid_invalid_split(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return all records, with ``is_valid`` indicating whether the required ids, date and text are present."""
    reviews_df = _load_cleaned_reviews(spark, snapshot_dir)
    flagged_df = reviews_df.withColumn("is_valid", rules.missing_fields_rule().passed)
    return flagged_df.select(
        "review_id", "user_id", "product_id", "review_date", "review_length", "is_valid"
    )


def accepted_values(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return records with an out-of-range rating or vote count, along with their source file."""
    records_df = canonicalize(Snapshot(spark, snapshot_dir).raw)
    invalid_df = rules.filter_violations(
        records_df, rules.accepted_values_rule(records_df.columns)
    )
    return invalid_df.select(
        "review_id", "source_file", "overall", "star_rating", "helpful_votes"
    )


def future_dates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return records dated after the run date, with the number of days ahead."""
    invalid_df = rules.filter_violations(
        canonicalize(Snapshot(spark, snapshot_dir).raw), rules.future_date_rule(TODAY)
    )
    days_ahead = datediff("review_date", lit(TODAY)).alias("days_ahead")
    return invalid_df.select("review_id", "source_file", "review_date", days_ahead)


def null_critical(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return records with a null in a critical column, tagged for quarantine."""
    reviews_df = _load_cleaned_reviews(spark, snapshot_dir)
    rule = rules.not_null_rule(reviews_df.columns)
    columns = "review_id product_id review_date star_rating rejection_reason run_id source_file ingestion_ts"
    return rules.tag_rejected(
        rules.filter_violations(reviews_df, rule), rule.name, RUN
    ).select(*columns.split())


def undisputed_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return curated reviews with no rejected record under the same id: a stricter set for sensitive uses."""
    screened_df = Snapshot(spark, snapshot_dir).screened()
    reviews_df = rules.exclude_rejected(
        filter_curated(screened_df), filter_rejected(screened_df)
    )
    return reviews_df.select("review_id", "product_id", "review_date", "star_rating")


def sentiment_scores(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each record's lexicon-based sentiment score and label."""
    snapshot = Snapshot(spark, snapshot_dir)
    scored_df = enrich(canonicalize(ensure_parallelism(snapshot.raw)), snapshot.lexicon)
    return scored_df.select("review_id", "sentiment_score", "sentiment_label")


def keyword_themes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each record's built-in theme."""
    return tag_theme(canonicalize(Snapshot(spark, snapshot_dir).raw)).select(
        "review_id", "keyword_theme"
    )


def custom_taxonomy_themes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each curated review's top-ranked theme and all matching themes from a user-defined taxonomy."""
    snapshot = Snapshot(spark, snapshot_dir)
    return apply_taxonomy(snapshot.curated(), snapshot.table("theme_keywords"))


def quarantine_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count rejected records by reason."""
    return rejection_counts(Snapshot(spark, snapshot_dir).screened())


def row_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the row counts used to verify that every record is either curated or quarantined."""
    screened_df = Snapshot(spark, snapshot_dir).screened()
    return gates.reconciliation(
        screened_df, filter_curated(screened_df), rejection_counts(screened_df)
    )


def zero_null_gate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count nulls per critical column in all records before validation, in silver and in the fact table."""
    snapshot = Snapshot(spark, snapshot_dir)
    candidates_df = add_lineage(enrich(snapshot.screened(), snapshot.lexicon), RUN)
    silver_df = filter_curated(candidates_df)
    return gates.null_report(
        {
            "candidates": candidates_df,
            "silver": silver_df,
            "fact_reviews": marts.fact_reviews(silver_df),
        }
    )


def fact_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the review fact table. A null in a critical column fails the query."""
    return gates.fail_on_null(
        marts.fact_reviews(add_lineage(Snapshot(spark, snapshot_dir).enriched(), RUN))
    )


def dim_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the product dimension."""
    return marts.dim_products(Snapshot(spark, snapshot_dir).enriched())


def daily_review_metrics(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate review volume, rating, sentiment and votes by day and category."""
    return marts.daily_review_metrics(Snapshot(spark, snapshot_dir).enriched())


def category_sentiment_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate rating, sentiment and label counts by category."""
    return marts.category_sentiment_summary(Snapshot(spark, snapshot_dir).enriched())


def product_review_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate review volume, rating, votes and sentiment by product."""
    return marts.product_review_summary(Snapshot(spark, snapshot_dir).enriched())


def negative_theme_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate negative reviews by category and theme."""
    return marts.negative_theme_summary(Snapshot(spark, snapshot_dir).enriched())


def _load_cleaned_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return clean(canonicalize(Snapshot(spark, snapshot_dir).raw))
