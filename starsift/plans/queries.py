"""Pipeline jobs and predefined reports, exposed as queries over a snapshot directory."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from starsift.operators import marts
from starsift.operators.curation import filter_curated
from starsift.plans import inspection
from starsift.plans.diff import diff_reviews
from starsift.plans.erasure import erase_reviewers
from starsift.plans.merge import merge_changes
from starsift.plans.refresh import (
    build_silver,
    ingest,
    write_bronze,
    publish_gold,
    refresh,
)
from starsift.plans.replay import replay_quarantine
from starsift.plans.reports import REPORTS, report_digest, run_reports
from starsift.snapshot import RUN, Snapshot
from starsift.sources.lakehouse import FLAT_LAYOUT, MONTHLY_LAYOUT, Lakehouse, Layout
from starsift.sources.scratch import checkpoint

PREVIOUS_RUN_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
MERGE_RUN = replace(RUN, source="review_changes", run_id="run-2")


def medallion_full_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run a full refresh from the archived JSON files and return control totals for all nine tables."""
    snapshot = Snapshot(spark, snapshot_dir)
    lakehouse = snapshot.new_lakehouse()
    refresh(
        lakehouse, replace(RUN, source=snapshot.json_files()), lexicon=snapshot.lexicon
    )
    return inspection.control_totals(inspection.all_tables(lakehouse))


def bronze_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the archived JSON files into bronze and return the stored records."""
    snapshot = Snapshot(spark, snapshot_dir)
    bronze = ingest(
        snapshot.new_lakehouse(), replace(RUN, source=snapshot.json_files())
    )
    columns = (
        "reviewer_id asin review_text summary overall helpful_first review_time unix_review_time verified "
        "title corrupt_line run_id ingestion_ts source_file"
    )
    return bronze.withColumn("helpful_first", get("helpful", 0)).select(
        *columns.split()
    )


def raw_feed_preview(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the first five records of each archived JSON file, for inspecting a feed before a run."""
    records = inspection.preview_feed(spark, Snapshot(spark, snapshot_dir).json_files())
    columns = (
        "source_file record_no reviewer_id asin review_text summary overall helpful_first review_time "
        "unix_review_time verified title corrupt_line file_records"
    )
    return records.withColumn("helpful_first", get("helpful", 0)).select(
        *columns.split()
    )


def silver_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build silver, enforcing its quality gates, and return the stored reviews."""
    columns = (
        "review_id product_id user_id review_text review_title star_rating helpful_votes review_date "
        "category product_title verified_purchase review_length title_length review_year review_month "
        "review_week helpful_vote_ratio sentiment_score sentiment_label keyword_theme run_id"
    )
    return (
        _build_silver_lakehouse(Snapshot(spark, snapshot_dir))
        .silver.read()
        .select(*columns.split())
    )


def quarantine_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the quarantine table and return its records with their rejection reason and lineage."""
    columns = (
        "review_id rejection_reason product_id user_id review_text review_title star_rating helpful_votes "
        "review_date category sentiment_label keyword_theme run_id source_file ingestion_ts"
    )
    return (
        _build_silver_lakehouse(Snapshot(spark, snapshot_dir))
        .quarantine.read()
        .select(*columns.split())
    )


def gold_marts_publish(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the six marts from the silver table and return their control totals."""
    lakehouse = _build_silver_lakehouse(Snapshot(spark, snapshot_dir))
    publish_gold(lakehouse)
    return inspection.mart_totals(lakehouse)


def sql_reports_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the ten predefined reports against gold and return each report's row count and first entry."""
    lakehouse = _build_silver_lakehouse(Snapshot(spark, snapshot_dir))
    publish_gold(lakehouse)
    return report_digest(run_reports(spark, lakehouse.gold_path))


def layer_row_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which layers exist and their row counts, after building silver but before publishing gold."""
    lakehouse = _build_silver_lakehouse(Snapshot(spark, snapshot_dir))
    tables = inspection.published_tables(lakehouse)
    layers = ("silver", "quarantine", "daily_review_metrics")
    return inspection.row_counts({name: tables[name] for name in layers})


def daily_mart_preview(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the daily mart and return its earliest 20 rows."""
    snapshot = Snapshot(spark, snapshot_dir)
    mart = snapshot.new_lakehouse().mart("daily_review_metrics")
    mart.overwrite(marts.daily_review_metrics(snapshot.enriched()))
    return inspection.preview(mart, marts.DAILY_GRAIN)


def quarantine_preview(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return five quarantined records per rejection reason, with the raw values that caused the rejection."""
    columns = (
        "review_id",
        "review_time",
        "overall",
        "helpful_votes",
        "user_id",
        "product_id",
        "review_text",
    )
    return inspection.sample_per_group(
        _build_silver_lakehouse(Snapshot(spark, snapshot_dir)).quarantine,
        "rejection_reason",
        columns,
    )


def reviewer_erasure(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Apply reviewer erasure requests to all stored layers and return the remaining silver reviews."""
    snapshot = Snapshot(spark, snapshot_dir)
    lakehouse = snapshot.new_lakehouse()
    build_silver(
        write_bronze(snapshot.raw, lakehouse, RUN), lakehouse, RUN, lexicon=None
    )
    erase_reviewers(snapshot.table("erasure_requests"), lakehouse)
    return lakehouse.silver.read().select(
        "review_id", "user_id", "product_id", "review_date", "star_rating"
    )


def silver_merge_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge the change feed into silver and return each review with its merge outcome in ``row_state``."""
    snapshot = Snapshot(spark, snapshot_dir)
    lakehouse = _build_silver_lakehouse(snapshot, MONTHLY_LAYOUT)
    merge_changes(
        snapshot.table("review_changes"), lakehouse, MERGE_RUN, snapshot.lexicon
    )
    columns = "review_id product_id review_date category star_rating helpful_votes sentiment_label row_state"
    merged = lakehouse.silver.read().join(
        lakehouse.applied_changes.read(), "review_id", "left"
    )
    return merged.select(*columns.split()).fillna({"row_state": "unchanged"})


def daily_mart_incremental_update(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the daily mart after an incremental merge, with each group's previous review count."""
    snapshot = Snapshot(spark, snapshot_dir)
    lakehouse = _build_silver_lakehouse(snapshot, MONTHLY_LAYOUT)
    mart = lakehouse.mart("daily_review_metrics")
    publish_gold(lakehouse, ["daily_review_metrics"])
    previous_counts = checkpoint(
        mart.read().selectExpr(*marts.DAILY_GRAIN, "total_reviews AS previous_reviews")
    )
    merge_changes(
        snapshot.table("review_changes"), lakehouse, MERGE_RUN, snapshot.lexicon
    )
    return (
        mart.read()
        .join(previous_counts, list(marts.DAILY_GRAIN), "left")
        .fillna({"previous_reviews": 0})
    )


def gold_incremental_update(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return control totals for all six marts after a merge incrementally updates the affected groups."""
    snapshot = Snapshot(spark, snapshot_dir)
    lakehouse = _build_silver_lakehouse(snapshot, MONTHLY_LAYOUT)
    publish_gold(lakehouse)
    merge_changes(
        snapshot.table("review_changes"), lakehouse, MERGE_RUN, snapshot.lexicon
    )
    return inspection.mart_totals(lakehouse)


def quarantine_replay(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Repair the dates of quarantined reviews, release those that pass validation, and return all outcomes."""
    snapshot = Snapshot(spark, snapshot_dir)
    lakehouse = _build_silver_lakehouse(
        snapshot, Layout(quarantine=("rejection_reason",))
    )
    return replay_quarantine(lakehouse, replace(RUN, run_id="run-2"), snapshot.lexicon)


def silver_run_diff(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Diff the current curated reviews against their state at the previous run's cutoff."""
    screened = Snapshot(spark, snapshot_dir).screened()
    before_cutoff = screened.where(col("received_at") < lit(PREVIOUS_RUN_CUTOFF))
    return diff_reviews(
        filter_curated(before_cutoff), filter_curated(screened)
    ).selectExpr(
        "review_id",
        "change_kind",
        "changed_columns",
        "old.star_rating AS old_rating",
        "new.star_rating AS new_rating",
    )


def report_daily_metrics(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the daily mart sorted by date."""
    return _build_report(
        "report_daily_metrics", Snapshot(spark, snapshot_dir).enriched()
    )


def report_category_sentiment(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the category mart sorted by average sentiment, descending."""
    return _build_report(
        "report_category_sentiment", Snapshot(spark, snapshot_dir).enriched()
    )


def report_product_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the full product mart sorted by review count, descending."""
    return _build_report(
        "report_product_summary", Snapshot(spark, snapshot_dir).enriched()
    )


def report_negative_themes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the negative theme mart sorted by negative review count, descending."""
    return _build_report(
        "report_negative_themes", Snapshot(spark, snapshot_dir).enriched()
    )


def kpi_best_sentiment_categories(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank categories by average sentiment score."""
    return _build_report(
        "kpi_best_sentiment_categories", Snapshot(spark, snapshot_dir).enriched()
    )


def kpi_dominant_negative_themes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank category and theme pairs by negative review count."""
    return _build_report(
        "kpi_dominant_negative_themes", Snapshot(spark, snapshot_dir).enriched()
    )


def kpi_top_rated_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top 20 products by average rating."""
    return _build_report(
        "kpi_top_rated_products", _load_unscored_reviews(spark, snapshot_dir)
    )


def kpi_most_reviewed_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top 20 products by review count."""
    return _build_report(
        "kpi_most_reviewed_products", _load_unscored_reviews(spark, snapshot_dir)
    )


def kpi_rating_trend(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the average rating over time."""
    return _build_report(
        "kpi_rating_trend", _load_unscored_reviews(spark, snapshot_dir)
    )


def kpi_helpful_categories(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank categories by total helpful votes."""
    return _build_report(
        "kpi_helpful_categories", _load_unscored_reviews(spark, snapshot_dir)
    )


def _build_silver_lakehouse(
    snapshot: Snapshot, layout: Layout = FLAT_LAYOUT
) -> Lakehouse:
    lakehouse = snapshot.new_lakehouse(layout)
    build_silver(snapshot.raw, lakehouse, RUN, snapshot.lexicon)
    return lakehouse


def _load_unscored_reviews(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load curated reviews with a null sentiment score, so reports that omit sentiment need no lexicon."""
    return (
        Snapshot(spark, snapshot_dir)
        .curated()
        .withColumn("sentiment_score", lit(None).cast("double"))
    )


def _build_report(name: str, silver: DataFrame) -> DataFrame:
    report = REPORTS[name]
    return report.numbered(marts.MARTS[report.mart](silver))
