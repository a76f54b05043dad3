"""Data quality queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.dedupe import keep_latest
from starsift.quality import consistency
from starsift.quality.expectations import evaluate_expectations
from starsift.quality.fields import required_fields_report, schema_drift
from starsift.quality.profiles import audit_sample, file_scorecard, profile_text_columns
from starsift.snapshot import Snapshot

TEXT_COLUMNS = (
    "reviewer_id asin review_text summary review_time verified title category".split()
)


def required_fields_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report which required fields each archived JSON file contains, and whether all are present."""
    return required_fields_report(Snapshot(spark, folder).table("review_lines"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types observed in each archived file, including unknown fields."""
    return schema_drift(Snapshot(spark, folder).table("review_lines"))


def expectation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each user-defined expectation against the raw feed."""
    snapshot = Snapshot(spark, folder)
    return evaluate_expectations(snapshot.raw, snapshot.table("quality_rules"))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw feed's text columns."""
    return profile_text_columns(Snapshot(spark, folder).raw, TEXT_COLUMNS)


def source_file_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid, re-sent and late records per source file."""
    return file_scorecard(Snapshot(spark, folder).screened())


def quality_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible sample of accepted and rejected reviews from every category."""
    return audit_sample(keep_latest(Snapshot(spark, folder).screened()))


def reposted_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Find curated reviews that duplicate their author's earlier review of the same product."""
    return consistency.find_reposts(Snapshot(spark, folder).curated())


def date_epoch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find curated reviews whose epoch timestamp conflicts with their date string."""
    return consistency.find_date_conflicts(Snapshot(spark, folder).curated())


def unlisted_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find reviewed products that are missing from the catalogue."""
    snapshot = Snapshot(spark, folder)
    return consistency.unlisted_products(
        snapshot.curated(), snapshot.table("product_listings")
    )


def rating_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's monthly rating distribution with the preceding year."""
    return consistency.rating_drift(Snapshot(spark, folder).curated())
