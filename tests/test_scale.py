"""Physical plan tests that verify the jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starsift.operators import joins, marts
from starsift.operators.curation import classify, rejection_counts
from starsift.operators.dedupe import mark_latest
from starsift.operators.joins import (
    BROADCAST_ROWS,
    filter_by_batch_keys,
    lookup,
    lookup_wide,
)
from starsift.operators.ordering import sum_before, with_running_aggregates
from starsift.operators.skew import find_skewed_keys
from starsift.plans.refresh import build_silver
from starsift.snapshot import RUN, Snapshot
from tests.support import LEXICON, executed_plan, raw, make_record, values

NUM_ROWS = 120_000


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed DataFrame with half its rows on one key, and lower the AQE skew thresholds to match its size."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_expr = "IF(id % 2 = 0, 'hot', string(id)) AS review_id"
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        key_expr, "id AS helpful_votes"
    )


def get_max_partition_size(df):
    return max(
        df.rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()
    )


def test_curation_uses_one_shuffle_and_one_vectorized_udf_pass(spark, awkward):
    plan = executed_plan(classify(Snapshot(spark, awkward).screened(), LEXICON))
    assert plan.count("Exchange") == 1 and re.findall(
        r"\w*(?:Python|Pandas|Join)", plan
    ) == ["ArrowEvalPython"]


def test_quarantine_report_uses_single_scan(spark, awkward):
    plan = executed_plan(rejection_counts(Snapshot(spark, awkward).screened()))
    assert plan.count("FileScan") == 1 and "Window" not in plan


def test_mart_deduplicates_before_shuffle_and_prunes_unused_columns(spark, awkward):
    plan = executed_plan(
        marts.daily_review_metrics(Snapshot(spark, awkward).enriched())
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan) and "received_at" not in plan


def test_marts_prune_review_text_from_silver_scan(spark, lakehouse):
    build_silver(raw(spark, make_record(review_text="Bad")), lakehouse, RUN, LEXICON)
    plans = {
        name: executed_plan(build_mart(lakehouse.silver.read()))
        for name, build_mart in marts.MARTS.items()
    }
    assert not any("review_text" in plan for plan in plans.values())
    assert "EqualTo(sentiment_label,negative)" in plans["negative_theme_summary"]


def test_deduplication_spreads_skewed_key_across_partitions(lopsided):
    assert find_skewed_keys(lopsided, "review_id") == ["hot"]
    marked_df = mark_latest(lopsided)
    assert get_max_partition_size(marked_df) < NUM_ROWS / 4
    assert marked_df.where("kept AND review_id = 'hot'").collect() == [
        ("hot", NUM_ROWS - 2, True)
    ]


def test_deduplication_is_deterministic_after_shuffle_output_loss(spark, lopsided):
    tied_duplicates_df = lopsided.withColumnRenamed("helpful_votes", "payload")
    marked_df = mark_latest(tied_duplicates_df, ["hot"])
    rows_before = sorted(marked_df.collect())

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    for shuffle_id in sorted(
        map(int, tracker.shuffleStatuses().keySet().mkString(" ").split())
    )[-3:]:
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().blockManagerId()
        )

    assert sorted(marked_df.collect()) == rows_before


def test_running_sum_spreads_skewed_key_across_partitions(lopsided):
    assert (
        get_max_partition_size(
            with_running_aggregates(
                lopsided, ["review_id"], ["helpful_votes"], n=sum_before(lit(1))
            )
        )
        < NUM_ROWS / 2
    )


def test_skew_join_applies_between_aggregations_on_join_key(lopsided):
    counts_df = lopsided.groupBy("review_id").count()
    for joined_df in (
        lookup(lopsided, counts_df, ["review_id"]),
        filter_by_batch_keys(lopsided, counts_df, "review_id"),
    ):
        assert "skew=true" in executed_plan(joined_df.groupBy("review_id").sum())


def test_lookup_broadcasts_only_tables_with_known_small_row_count(lopsided):
    lookup_df = lopsided.groupBy("review_id").count()
    for row_count, expect_broadcast in [
        (None, False),
        (BROADCAST_ROWS + 1, False),
        (NUM_ROWS, True),
    ]:
        plan = executed_plan(
            lookup(lopsided, lookup_df, ["review_id"], table_rows=row_count).agg(
                F.sum("count")
            )
        )
        assert ("Broadcast" in plan) == expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left_anti"])
@pytest.mark.parametrize(
    ("bitmaps", "most_shuffled"), [(joins.MAX_BITMAPS, 0.26 * NUM_ROWS), (1, NUM_ROWS)]
)
def test_lookup_wide_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, how, bitmaps, most_shuffled
):
    df = spark.range(NUM_ROWS).selectExpr("nullif(id, 8) AS key", "id AS payload")
    lookup_df = df.where("payload % 4 = 0").selectExpr("key", "-payload AS found")
    shuffled_counts = []
    monkeypatch.setattr(joins, "MAX_BITMAPS", bitmaps)
    monkeypatch.setattr(
        joins,
        "lookup",
        lambda left_df, *args: shuffled_counts.append(left_df.count())
        or lookup(left_df, *args),
    )

    joined_df = lookup_wide(df, lookup_df, ["key"], how, BROADCAST_ROWS + 1)

    assert values(joined_df) == values(lookup(df, lookup_df, ["key"], how))
    assert NUM_ROWS / 4 <= sum(shuffled_counts) <= most_shuffled


def test_lookup_wide_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        lookup_wide(
            spark.range(1),
            spark.range(1).selectExpr("int(id) AS id"),
            ["id"],
            "inner",
            1,
        )
