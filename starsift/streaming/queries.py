"""Queries that replay a snapshot's tables through the streaming jobs, restarting each job between waves."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from starsift.operators.conform import REQUIRED_COLUMNS
from starsift.operators.curation import curated, filter_rejected
from starsift.plans.refresh import triage
from starsift.snapshot import RUN, TODAY, Snapshot
from starsift.sources import files
from starsift.sources.lakehouse import MONTHLY_LAYOUT
from starsift.streaming.change_matching import ChangeMatcher
from starsift.streaming.daily_metrics import LiveDailyMetrics
from starsift.streaming.layers import (
    bronze_writer,
    records_per_file,
    review_outcomes,
    silver_writer,
)
from starsift.streaming.low_ratings import LowRatingAlerts
from starsift.streaming.quality_monitor import QualityMonitor, small_state_session
from starsift.streaming.replay import drain, replay, waves_by_time
from starsift.streaming.sessions import ReviewerSessions


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archived JSON files into bronze in two waves and return record counts per file."""
    snapshot = Snapshot(spark, folder)
    staging_dir = snapshot.json_files()
    input_dir = snapshot.new_folder("inbox")
    state_dir = snapshot.new_folder("bronze")
    file_names = files.list_children(spark, staging_dir)
    for wave in (
        file_names[: len(file_names) // 2],
        file_names[len(file_names) // 2 :],
    ):
        for name in wave:
            files.move(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
        drain(
            bronze_writer(
                spark,
                replace(RUN, source=input_dir),
                f"{state_dir}/bronze",
                f"{state_dir}/progress",
            )
        )
    read_schema = "source_file string, corrupt_line string, asin string"
    return records_per_file(
        spark.read.schema(read_schema).parquet(f"{state_dir}/bronze")
    )


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the review stream into silver and quarantine and return each review's outcome."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.new_lakehouse(MONTHLY_LAYOUT)
    state_dir = snapshot.new_folder("silver-stream")
    replay(
        lambda stream_df: silver_writer(
            stream_df, lakehouse, lambda: RUN, snapshot.lexicon, state_dir
        ),
        _raw_with_arrival_waves(snapshot),
    )
    if not lakehouse.silver.exists():
        empty_df = triage(snapshot.raw.limit(0), RUN, snapshot.lexicon)
        return review_outcomes(curated(empty_df), filter_rejected(empty_df))
    return review_outcomes(lakehouse.silver.read(), lakehouse.quarantine.read())


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily metrics mart after replaying the review stream."""
    snapshot = Snapshot(spark, folder)
    mart = snapshot.new_table("daily-mart")
    state_dir = snapshot.new_folder("daily-stream")
    job = LiveDailyMetrics(mart, state_dir, snapshot.lexicon, TODAY)
    replay(job.writer, _raw_with_arrival_waves(snapshot))
    return job.metrics()


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's rejection rate and alerts over sliding 24-hour windows."""
    snapshot = Snapshot(spark, folder)
    job = QualityMonitor(spark, snapshot.new_folder("quality-monitor"), TODAY)
    replay_input = _raw_with_arrival_waves(
        snapshot, *REQUIRED_COLUMNS, "helpful", "received_at"
    )
    replay(job.writer, replay_input, session=small_state_session(spark))
    return job.windows()


def stream_low_rating_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every streak of three or more low ratings for a product."""
    snapshot = Snapshot(spark, folder)
    job = LowRatingAlerts(spark, snapshot.new_folder("low-ratings"), TODAY)
    replay(
        job.writer,
        _raw_with_arrival_waves(snapshot, *REQUIRED_COLUMNS, "helpful", "received_at"),
    )
    return job.alerts()


def stream_reviewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reviewer's sessions, used to detect accounts that post many reviews within minutes."""
    snapshot = Snapshot(spark, folder)
    job = ReviewerSessions(spark, snapshot.new_folder("sessions"))
    replay(
        job.writer,
        _raw_with_arrival_waves(snapshot, "reviewer_id", "asin", "received_at"),
    )
    return job.sessions()


def stream_change_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each edit or delete to the latest delivery of its review in the preceding 30 days."""
    snapshot = Snapshot(spark, folder)
    job = ChangeMatcher(spark, snapshot.new_folder("change-matching"))
    deliveries = _raw_with_arrival_waves(snapshot, *REQUIRED_COLUMNS, "received_at")
    changes_df = snapshot.table("review_changes")
    replay(
        job.writer, deliveries, (changes_df, waves_by_time(changes_df, "changed_at"))
    )
    return job.matches()


def _raw_with_arrival_waves(
    snapshot: Snapshot, *columns: str
) -> tuple[DataFrame, Column]:
    return snapshot.raw.select(*columns or "*"), waves_by_time(
        snapshot.raw, "received_at"
    )
