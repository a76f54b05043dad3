"""Tests that streaming jobs produce the same results regardless of arrival order or a mid-batch crash."""

import gzip
import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.skew import get_shuffle_partitions
from starsift.plain_sql import statement
from starsift.plans.erasure import erase_reviewers
from starsift.snapshot import RUN, TODAY, Snapshot
from starsift.sources.tables import Table
from starsift.streaming import replay as replays
from starsift.streaming.batches import PERIOD
from starsift.streaming.change_matching import ChangeMatcher
from starsift.streaming.daily_metrics import LiveDailyMetrics
from starsift.streaming.layers import bronze_writer, review_outcomes, silver_writer
from starsift.streaming.low_ratings import LowRatingAlerts
from starsift.streaming.quality_monitor import QualityMonitor, small_state_session
from starsift.streaming.replay import drain, replay, waves_by_time
from starsift.streaming.sessions import ReviewerSessions
from tests.support import (
    LEXICON,
    assert_same_rows,
    run_duckdb,
    raw,
    make_record,
    utc,
    values,
)


@pytest.fixture
def snapshot(spark, awkward):
    return Snapshot(spark, awkward)


@pytest.fixture
def crash_once(monkeypatch):
    """Fail micro-batch 1 after it is processed but before Spark commits it, then restart the query."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def foreach_batch_with_crash(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise ConnectionError("lost the cluster")

        return original_foreach_batch(writer, process_and_crash)

    def drain_with_restart(writer):
        try:
            drain(writer)
        except StreamingQueryException:
            drain(writer)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(replays, "drain", drain_with_restart)
    yield
    assert failed_batch_ids


def assign_batches_by_hash(df):
    return df, pmod(F.hash("*"), lit(3))


def assert_matches_reference_sql(actual_df, snapshot, query_name):
    assert_same_rows(
        actual_df, run_duckdb(snapshot.folder, statement("streaming", query_name))
    )


def test_silver_and_quarantine(snapshot, lakehouse, tmp_path, crash_once):
    def make_writer(stream_df):
        return silver_writer(
            stream_df, lakehouse, lambda: RUN, snapshot.lexicon, str(tmp_path)
        )

    replay(make_writer, assign_batches_by_hash(snapshot.raw))
    outcomes_df = review_outcomes(lakehouse.silver.read(), lakehouse.quarantine.read())
    assert_matches_reference_sql(outcomes_df, snapshot, "stream_silver_upsert")


def test_quality_monitor(spark, snapshot, tmp_path, crash_once):
    job = QualityMonitor(spark, str(tmp_path), TODAY)
    shuffle_partitions = get_shuffle_partitions(spark)

    def make_writer(stream_df):
        assert get_shuffle_partitions(spark) == shuffle_partitions
        return job.writer(stream_df)

    replay(
        make_writer,
        assign_batches_by_hash(snapshot.raw),
        session=small_state_session(spark, stores=2),
    )
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 2
    assert_matches_reference_sql(job.windows(), snapshot, "stream_quality_monitor")


def test_sessions(spark, snapshot, tmp_path, crash_once):
    job = ReviewerSessions(spark, str(tmp_path))
    replay(job.writer, assign_batches_by_hash(snapshot.raw))
    assert_matches_reference_sql(job.sessions(), snapshot, "stream_reviewer_sessions")


def test_change_matching(spark, snapshot, tmp_path, crash_once):
    job = ChangeMatcher(spark, str(tmp_path))
    replay(
        job.writer,
        assign_batches_by_hash(snapshot.raw),
        assign_batches_by_hash(snapshot.table("review_changes")),
    )
    assert_matches_reference_sql(job.matches(), snapshot, "stream_change_matching")


def test_low_rating_alerts(spark, snapshot, tmp_path, crash_once):
    job = LowRatingAlerts(spark, str(tmp_path), TODAY)
    replay(
        job.writer, (snapshot.raw, waves_by_time(snapshot.raw, "received_at", waves=5))
    )
    assert_matches_reference_sql(job.alerts(), snapshot, "stream_low_rating_alerts")


def test_low_rating_streak_extends_across_batches(spark, tmp_path):
    low_ratings = [
        make_record(
            reviewer_id=f"U{day}", overall=2.0, received_at=utc(2024, 1, day, 12)
        )
        for day in (1, 2, 4, 5)
    ]
    duplicate = low_ratings[0] | {"overall": 5.0, "received_at": utc(2024, 1, 3, 12)}
    job = LowRatingAlerts(spark, str(tmp_path))
    replay(job.writer, (raw(spark, *low_ratings, duplicate), F.day("received_at")))
    day_columns = map(F.day, ["started_at", "alerted_at", "last_at"])
    assert values(job.alerts(), *day_columns, "streak_length") == [(1, 4, 5, 4)]
    assert values(spark.read.parquet(f"{tmp_path}/alerts"), "streak_length") == [4]


def test_daily_metrics_retract_superseded_review_versions(spark, tmp_path):
    versions = [(1, 1, 5.0), (2, 2, 9.0), (3, 0, 1.0), (4, 3, 4.0), (5, 4, 2.0)]
    records = [
        make_record(received_at=utc(2024, 1, day, 12), helpful=[votes], overall=rating)
        for day, votes, rating in versions
    ]
    job = LiveDailyMetrics(
        Table(spark, f"{tmp_path}/mart"), f"{tmp_path}/state", LEXICON, TODAY
    )
    replay(job.writer, (raw(spark, *records), F.day("received_at")))
    assert values(
        job.metrics(), "total_reviews", "avg_rating", "total_helpful_votes"
    ) == [(1, 2.0, 4)]


@pytest.mark.parametrize("kind", ["daily metrics", "low ratings"])
def test_state_file_reads_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch, kind
):
    state_path = f"{tmp_path}/state"
    files_per_batch = []
    original_parquet = DataFrameReader.parquet
    job = LowRatingAlerts(spark, state_path)
    if kind == "daily metrics":
        job = LiveDailyMetrics(Table(spark, f"{tmp_path}/mart"), state_path, LEXICON)

    def read_and_count_files(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        files_per_batch[-1] += sum(state_path in path for path in df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_files)
    reviews = [
        make_record(
            reviewer_id=f"U{day}", overall=1.0, received_at=utc(2024, 1, day, 12)
        )
        for day in range(1, 7)
    ]
    replay(
        lambda stream_df: files_per_batch.append(0) or job.writer(stream_df),
        (raw(spark, *reviews), F.day("received_at")),
    )
    assert len(files_per_batch) == 6 and 0 < files_per_batch[-1] <= files_per_batch[2]


def test_late_record_merges_two_sessions(spark, tmp_path):
    event_times = {
        "P1": utc(2024, 1, 1, 10),
        "P2": utc(2024, 1, 1, 11),
        None: utc(2024, 1, 1, 10, 30),
    }
    raw_df = raw(
        spark,
        *(
            make_record(asin=asin, received_at=event_time)
            for asin, event_time in event_times.items()
        ),
    )
    job = ReviewerSessions(spark, str(tmp_path))
    replay(job.writer, (raw_df, isnull("asin").cast("int")))
    assert values(job.sessions(), "records", "products") == [(3, 2)]


def test_sessions_extend_and_merge_across_period_boundary(spark, tmp_path):
    boundary = utc(1970, 1, 1, 0) + 650 * PERIOD
    minutes_by_batch = [[-50, 10, 300, 900], [-20], [-75, 35, 920]]
    records = [
        make_record(
            asin=str(batch_id), received_at=boundary + timedelta(minutes=minute)
        )
        for batch_id, minutes in enumerate(minutes_by_batch)
        for minute in minutes
    ]
    job = ReviewerSessions(spark, str(tmp_path))
    replay(job.writer, (raw(spark, *records), col("asin").cast("int")))
    minutes = [
        (unix_seconds(column) - boundary.timestamp()) / 60
        for column in ("session_start", "session_end")
    ]
    expected = [(-75, 35, 5, 3), (300, 300, 1, 1), (900, 920, 2, 2)]
    assert values(job.sessions(), *minutes, "records", "products") == expected


@pytest.mark.parametrize("kind", ["sessions", "change matching"])
def test_late_record_does_not_scan_intervening_period_partitions(
    spark, tmp_path, monkeypatch, kind
):
    scanned_periods = []
    original_parquet = DataFrameReader.parquet

    def read_and_track_periods(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        scanned_periods[-1].update(
            map(int, re.findall(r"/period=(\d+)/", " ".join(df.inputFiles())))
        )
        return df

    periods_by_batch = [range(640, 660), [640, 660]]
    records = [
        make_record(
            source_file=str(batch_id), received_at=utc(1970, 1, 2, 0) + period * PERIOD
        )
        for batch_id, periods in enumerate(periods_by_batch)
        for period in periods
    ]
    job, source_dfs = ReviewerSessions(spark, str(tmp_path)), [raw(spark, *records)]
    if kind == "change matching":
        job, change_id_expr = (
            ChangeMatcher(spark, str(tmp_path)),
            "xxhash64(source_file, received_at) AS change_id",
        )
        source_dfs.append(
            source_dfs[0].selectExpr(
                "*",
                change_id_expr,
                "'upsert' AS change_type",
                "received_at AS changed_at",
            )
        )

    def make_writer(*streams):
        scanned_periods.append(set())
        monkeypatch.setattr(DataFrameReader, "parquet", read_and_track_periods)
        return job.writer(*streams)

    replay(
        make_writer,
        *((source_df, col("source_file").cast("int")) for source_df in source_dfs),
    )
    assert 640 in scanned_periods[-1] and scanned_periods[-1].isdisjoint(
        range(642, 659)
    )


def test_bronze_stream_ingests_each_file_once_and_rejects_edits(
    spark, lakehouse, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    writer = bronze_writer(
        spark,
        replace(RUN, source=str(landing_dir)),
        lakehouse.bronze_path,
        f"{tmp_path}/progress",
    )
    # The second line is intentionally malformed.
    (landing_dir / "a.json").write_text('{"asin": "P1"}\n{"asin\n')
    drain(writer)
    (landing_dir / "b.json.gz").write_bytes(gzip.compress(b'{"asin": "P2"}\n'))
    drain(writer)
    drain(writer)

    expected = [
        ("a.json", None, '{"asin'),
        ("a.json", "P1", None),
        ("b.json.gz", "P2", None),
    ]
    assert (
        values(lakehouse.bronze.read(), "source_file", "asin", "corrupt_line")
        == expected
    )
    with pytest.raises(ValueError, match="belongs to a stream"):
        erase_reviewers(raw(spark, make_record()), lakehouse)
