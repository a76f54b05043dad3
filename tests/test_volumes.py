"""Tests for shuffle volume, storage, broadcast size and per-task data volume. All reviews are synthetic."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, concat, concat_ws, expr, lit, sha2

from starsift.analytics import co_reviews
from starsift.analytics.trends import dashboard_cube
from starsift.operators import joins, marts
from starsift.operators.curation import curated, filter_rejected
from starsift.operators.dedupe import RANKING_COLUMNS
from starsift.plans import refresh
from starsift.plans.incremental import load_batch
from starsift.plans.merge import merge_changes
from starsift.quality.profiles import profile_text_columns
from starsift.snapshot import RUN, Snapshot
from starsift.sources import edits
from starsift.sources.compaction import compact
from starsift.sources.lakehouse import FLAT_LAYOUT
from starsift.sources.tables import Table
from tests.support import (
    LEXICON,
    assert_same_rows,
    executed_plan,
    raw,
    make_record,
    stored_files,
    values,
)

NUM_ROWS = 30_000


@contextmanager
def measuring(spark):
    """Yield shuffle write and result size metrics summed over the block's stages, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                bytes=stage.shuffleWriteBytes(),
                rows=stage.shuffleWriteRecords(),
                sent=stage.resultSize(),
            )


def noise(num_hashes):
    """Return a string column with 128 hex digits per hash, unique for each ``id``."""
    return concat(
        *(sha2(concat_ws("-", "id", lit(salt)), 512) for salt in range(num_hashes))
    )


def make_long_reviews(spark, start, end):
    raw_df = spark.range(start, end, numPartitions=2).crossJoin(
        broadcast(raw(spark, make_record()))
    )
    return raw_df.withColumn("review_text", noise(16)).drop("id")


def make_dated_reviews(spark, start, end):
    """Build reviews alternating between March and April, with every 100th a late-arriving January review.

    ``unix_review_time`` holds the row ID.
    """
    raw_df = spark.range(start, end, numPartitions=2).crossJoin(
        broadcast(raw(spark, make_record()))
    )
    review_time = expr("concat(IF(id % 100 = 0, 1, 3 + id % 2), ' 9, 2023')")
    columns = {
        "review_text": noise(4),
        "review_time": review_time,
        "unix_review_time": col("id"),
    }
    return raw_df.withColumns(columns).drop("id")


def get_compression_codecs(paths):
    file_metadata = (pq.read_metadata(path) for path in paths)
    return {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    }


def test_tile_does_not_reaggregate_pairs_on_every_batch(monkeypatch):
    input_sizes, factorize = [], pd.factorize
    monkeypatch.setattr(
        pd,
        "factorize",
        lambda items: input_sizes.append(len(items)) or factorize(items),
    )
    batches = [
        {"left": [[n % 100]], "right": [list(range(100, 150))], "weight": [2]}
        for n in range(200)
    ]
    monkeypatch.setattr(co_reviews, "_CHUNK_PAIRS", 100)

    pair_counts = co_reviews._Tally.of(map(pa.record_batch, batches))

    assert sorted(zip(pair_counts.a, pair_counts.b, pair_counts.shared)) == [
        (a, b, 4) for a in range(100) for b in range(100, 150)
    ]
    assert sum(input_sizes) < 10 * 200 * 50


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_large_edit_does_not_shuffle_text(
    spark, tmp_path, lakehouse, configure, monkeypatch, partition_by
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(edits, "_TASK_BYTES", 1_000)
    df = spark.range(NUM_ROWS).withColumn("text", noise(4))
    df = df.selectExpr(
        "id", "nullif(id % 25000, 8) AS key", "text", "int(id % 3) AS part"
    )
    table = Table(spark, str(tmp_path / "table"), partition_by)
    table.overwrite(df)

    with measuring(spark) as metrics, lakehouse.journal.update() as update:
        edit = update.edit(
            table, df.where("id % 2 = 0").select("key"), df.where("id = 4")
        )
        assert values(edit.removed(), "id") == list(range(0, NUM_ROWS, 2))

    assert edit.removed_rows == NUM_ROWS / 2 and metrics["bytes"] < 50 * NUM_ROWS
    assert values(table.read()) == values(df.where("id % 2 = 1 OR id = 4"))


def test_semi_join_does_not_broadcast_many_long_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    df = spark.range(2 * NUM_ROWS, numPartitions=2).withColumn("key", noise(1))
    with measuring(spark) as metrics:
        matched_df = joins.adaptive_semi_join(
            df, df.where(f"id < {NUM_ROWS}").select("key"), NUM_ROWS
        )
        assert values(matched_df.selectExpr("count(*) AS n", "max(id) AS last")) == [
            (NUM_ROWS, NUM_ROWS - 1)
        ]
    assert metrics["sent"] < 16 * NUM_ROWS


def test_load_reshuffles_text_only_for_conflicting_reviews(
    spark, lakehouse, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "FEW_KEYS", 10)
    lakehouse = replace(lakehouse, layout=FLAT_LAYOUT)
    load_batch(make_long_reviews(spark, 0, 50), lakehouse, RUN, None)

    with measuring(spark) as metrics:
        load_batch(
            make_long_reviews(spark, 0, 1_000),
            lakehouse,
            replace(RUN, batch_no=1),
            None,
        )

    # A batch of this size is shuffled once, for deduplication within the batch.
    assert metrics["bytes"] < 1.5 * 1_000 * 2_048
    assert Counter(values(lakehouse.silver.read(), "first_batch")) == {0: 50, 1: 950}
    assert lakehouse.quarantine.read().count() == 50


def test_large_refresh_shuffles_only_duplicate_reviews(spark, lakehouse, monkeypatch):
    monkeypatch.setattr(refresh, "SMALL_FEED", 100)
    lakehouse = replace(lakehouse, layout=FLAT_LAYOUT)
    duplicates_df = make_long_reviews(spark, 0, 50)
    raw_df = make_long_reviews(spark, 0, 1_000).union(
        duplicates_df.withColumn("source_file", lit("b.json"))
    )

    with measuring(spark) as metrics:
        summary = refresh.build_silver(raw_df, lakehouse, RUN, LEXICON)

    assert (summary.curated_rows, summary.rejections) == (
        1_000,
        {"duplicate_review_id": 50},
    )
    assert metrics["bytes"] < 0.25 * 1_000 * 2_048
    stored_df = joins.union_all([lakehouse.silver.read(), lakehouse.quarantine.read()])
    assert values(stored_df, "review_text", "delivered_file") == values(
        raw_df, "review_text", "source_file"
    )


def test_layers_use_zstd_compression(spark, lakehouse):
    refresh.build_silver(raw(spark, make_record(), make_record()), lakehouse, RUN, None)
    assert get_compression_codecs(
        Path(lakehouse.silver_path).parent.rglob("*.parquet")
    ) == {"ZSTD"}


def test_staged_files_use_zstd_compression(spark, lakehouse):
    with lakehouse.journal.update() as update:
        assert get_compression_codecs(update.stage(spark.range(9)).inputFiles()) == {
            "ZSTD"
        }


def test_large_incremental_batches_match_full_refresh(
    spark, lakehouse, awkward, monkeypatch
):
    raw_df = Snapshot(spark, awkward).raw
    full_refresh_df = refresh.triage(raw_df, RUN, LEXICON)
    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    monkeypatch.setattr(refresh, "SMALL_FEED", 0)

    in_first_batch = col("source_file").isin("file-0.json", "file-2.json")
    for batch_no, predicate in enumerate([in_first_batch, ~in_first_batch]):
        load_batch(
            raw_df.where(predicate), lakehouse, replace(RUN, batch_no=batch_no), LEXICON
        )

    columns = (
        "review_id",
        *RANKING_COLUMNS,
        "review_text",
        "sentiment_score",
        "rejection_reason",
    )
    assert values(lakehouse.silver.read(), *columns[:-1]) == values(
        curated(full_refresh_df), *columns[:-1]
    )
    assert values(lakehouse.quarantine.read(), *columns) == values(
        filter_rejected(full_refresh_df), *columns
    )


def test_cube_partition_count_scales_with_cardinality(spark):
    dimension_exprs = (
        "'toys' AS category",
        "2023 AS review_year",
        "'neutral' AS sentiment_label",
    )
    id_exprs = "string(id) AS user_id", "string(id % 50) AS product_id"
    reviews_df = spark.range(450).selectExpr(
        *dimension_exprs, *id_exprs, "4 AS star_rating", "1 AS helpful_votes"
    )

    cube_df = dashboard_cube(reviews_df, task_groups=100)

    (num_partitions,) = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", executed_plan(cube_df)
    )
    assert int(num_partitions) >= 8 * 500 / 100
    assert (
        values(cube_df, "total_reviews", "reviewers", "products")
        == [(450, 450, 50)] * 8
    )


def test_profile_does_not_shuffle_rows_of_skewed_value(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "IF(id % 10 = 0, 'false', 'true') AS verified"
    )
    with measuring(spark) as metrics:
        assert values(
            profile_text_columns(df, ["verified"]), "top_value", "top_count"
        ) == [("true", 0.9 * NUM_ROWS)]
    assert metrics["rows"] < 100


def test_large_merge_updates_daily_mart(spark, lakehouse, awkward, monkeypatch):
    snapshot = Snapshot(spark, awkward)
    refresh.build_silver(snapshot.raw, lakehouse, RUN, LEXICON)
    refresh.publish_gold(lakehouse, ["daily_review_metrics"])
    mart = lakehouse.mart("daily_review_metrics")
    rows_before = values(mart.read())
    monkeypatch.setattr(joins, "FEW_KEYS", 0)

    merge_changes(snapshot.table("review_changes"), lakehouse, RUN, LEXICON)

    assert values(mart.read()) != rows_before
    assert_same_rows(mart.read(), marts.daily_review_metrics(lakehouse.silver.read()))


@pytest.mark.parametrize("codec", ["ZSTD", "SNAPPY"])
def test_compaction_preserves_compression_codec(spark, tmp_path, lakehouse, codec):
    table = Table(spark, str(tmp_path / "table"))
    spark.range(100, numPartitions=4).write.parquet(table.path, compression=codec)
    assert compact(table, lakehouse.journal) == 4
    assert get_compression_codecs(Path(table.path).rglob("*.parquet")) == {codec}


@pytest.mark.parametrize("few_keys", [10, joins.FEW_KEYS])
def test_large_load_shuffles_only_fragmented_month_partitions(
    spark, lakehouse, monkeypatch, few_keys
):
    monkeypatch.setattr(refresh, "SMALL_FEED", 100)
    monkeypatch.setattr(joins, "FEW_KEYS", few_keys)
    # Of the 60 duplicates, 20 rank below the existing record, 20 supersede it, and 20 supersede it but are invalid.
    overrides = {
        "helpful": expr("array(IF(unix_review_time < 19960, 0L, 9L))"),
        "overall": expr("IF(unix_review_time BETWEEN 19980 AND 19999, 9D, 5D)"),
    }
    batches = make_dated_reviews(spark, 0, 20_000), make_dated_reviews(
        spark, 19_940, 40_000
    ).withColumns(overrides)

    for batch_no, batch_df in enumerate(batches):
        with measuring(spark) as metrics:
            load_batch(batch_df, lakehouse, replace(RUN, batch_no=batch_no), None)
        assert metrics["bytes"] < 0.3 * 20_000 * 512

    silver_df = lakehouse.silver.read()
    quarantine_df = lakehouse.quarantine.read()
    expected_ids = [*range(19_980), *range(20_000, 40_000)]
    expected = [
        (n, 3 + n % 2 if n % 100 else 1, 2 if n < 19_960 else 9, n // 20_000)
        for n in expected_ids
    ]
    assert (
        values(
            silver_df,
            "unix_review_time",
            "review_month",
            "helpful_votes",
            "first_batch",
        )
        == expected
    )
    expected_rejections = {"duplicate_review_id": 60, "accepted_values_violation": 20}
    assert Counter(values(quarantine_df, "rejection_reason")) == expected_rejections
    assert edits.IN_PLACE not in silver_df.columns + quarantine_df.columns
    assert len(
        stored_files(f"{lakehouse.silver_path}/review_year=2023/review_month=1")
    ) == len(batches)


def test_mark_in_place_keeps_each_staged_row_exactly_once(
    spark, lakehouse, monkeypatch
):
    monkeypatch.setattr(edits, "_TASK_BYTES", 1_000)
    df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "id", "IF(id % 10 = 0, 2, nullif(id % 2, 1)) AS part"
    )
    with lakehouse.journal.update() as update:
        staged_df = update.stage(df, file_rows=NUM_ROWS // 3)
        to_shuffle_df, in_place_df = edits.split_marked(
            edits.mark_in_place(staged_df, ["part"])
        )

        assert len(staged_df.inputFiles()) == 3
        assert values(to_shuffle_df) == values(df.where("id % 10 = 0"))
        assert values(in_place_df) == values(df.where("id % 10 > 0"))


def test_large_refresh_shuffles_only_fragmented_month_partitions(
    spark, lakehouse, monkeypatch
):
    invalid_df = make_dated_reviews(spark, 20_000, NUM_ROWS).withColumn(
        "overall", lit(9.0)
    )
    raw_df = joins.union_all(
        [
            make_dated_reviews(spark, 0, 20_000),
            make_dated_reviews(spark, 0, 50),
            invalid_df,
        ]
    )
    triaged_df = refresh.triage(raw_df, RUN, None)
    monkeypatch.setattr(refresh, "SMALL_FEED", 100)

    with measuring(spark) as metrics:
        summary = refresh.build_silver(raw_df, lakehouse, RUN, None)

    assert metrics["bytes"] < 0.1 * NUM_ROWS * 512
    assert summary.curated_rows == 20_000
    assert summary.rejections == {
        "accepted_values_violation": 10_000,
        "duplicate_review_id": 50,
    }
    assert_same_rows(lakehouse.silver.read(), curated(triaged_df))
    assert_same_rows(lakehouse.quarantine.read(), filter_rejected(triaged_df))
    assert (
        len(stored_files(f"{lakehouse.silver_path}/review_year=2023/review_month=1"))
        == 1
    )
