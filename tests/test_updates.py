"""Tests for jobs that update lakehouse layers in place: incremental loads, merges, replays and erasures."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from starsift.operators import marts
from starsift.operators.curation import curated, filter_rejected
from starsift.operators.dedupe import RANKING_COLUMNS
from starsift.operators.lexicon import InlineLexicon
from starsift.operators.marts import MARTS
from starsift.plans.cycle import run_update_cycle
from starsift.plans.erasure import erase_reviewers
from starsift.plans.incremental import load_batch
from starsift.plans.inspection import all_tables
from starsift.plans.merge import merge_changes
from starsift.plans.refresh import (
    build_silver,
    publish_gold,
    refresh_from_records,
    triage,
)
from starsift.plans.replay import replay_quarantine
from starsift.plans.rescore import rescore
from starsift.snapshot import RUN, Snapshot
from starsift.sources.lakehouse import FLAT_LAYOUT, MONTHLY_LAYOUT, Layout
from tests.support import (
    LEXICON,
    assert_same_rows,
    make_dataframe,
    raw,
    make_record,
    stopping_at_move,
    stored_files,
    utc,
    values,
)

COMPARISON_COLUMNS = (
    "review_id",
    *RANKING_COLUMNS,
    "review_text",
    "sentiment_score",
    "keyword_theme",
)


def assert_gold_consistent_with_silver(lakehouse):
    silver_df = lakehouse.silver.read()
    for name, build_mart in MARTS.items():
        assert_same_rows(lakehouse.mart(name).read(), build_mart(silver_df))


def list_all_table_files(lakehouse):
    tables = [
        *all_tables(lakehouse).values(),
        lakehouse.applied_changes,
        lakehouse.rejected_changes,
    ]
    return {
        table.path: stored_files(table.path)
        for table in [*tables, lakehouse.erased_reviewers]
    }


def change(number, change_type, day, **fields):
    return make_record(**fields) | {
        "change_id": number,
        "change_type": change_type,
        "changed_at": utc(2024, 1, day),
    }


def merge(lakehouse, *changes, number=0):
    merge_changes(
        make_dataframe(lakehouse.spark, "review_changes", changes),
        lakehouse,
        replace(RUN, batch_no=number),
        LEXICON,
    )


def load(lakehouse, number, raw_df):
    return load_batch(raw_df, lakehouse, replace(RUN, batch_no=number), LEXICON)


def test_out_of_order_batches_match_full_refresh(spark, lakehouse, awkward):
    raw_df = Snapshot(spark, awkward).raw
    for batch_no, file_names in enumerate(
        [["file-2.json"], ["file-0.json", "file-3.json"], ["file-1.json"]]
    ):
        load(lakehouse, batch_no, raw_df.where(col("source_file").isin(file_names)))
        if batch_no == 1:
            publish_gold(lakehouse)

    full_refresh_df = triage(raw_df, RUN, LEXICON)
    assert values(lakehouse.silver.read(), *COMPARISON_COLUMNS) == values(
        curated(full_refresh_df), *COMPARISON_COLUMNS
    )
    quarantine_columns = (*COMPARISON_COLUMNS, "rejection_reason")
    assert values(lakehouse.quarantine.read(), *quarantine_columns) == values(
        filter_rejected(full_refresh_df), *quarantine_columns
    )
    assert_gold_consistent_with_silver(lakehouse)


def test_newer_duplicate_moves_review_without_rewriting_other_partitions(
    spark, lakehouse
):
    load(
        lakehouse,
        1,
        raw(spark, make_record(), make_record(asin="P2", review_time="1 5, 2022")),
    )
    other_year_files = stored_files(f"{lakehouse.silver_path}/review_year=2022")

    assert load(lakehouse, 2, raw(spark, make_record(review_time="4 1, 2023")))

    assert values(
        lakehouse.silver.read(), "product_id", "review_month", "first_batch"
    ) == [("P1", 4, 1), ("P2", 1, 1)]
    assert values(lakehouse.quarantine.read(), "rejection_reason", "review_month") == [
        ("duplicate_review_id", 3)
    ]
    assert stored_files(f"{lakehouse.silver_path}/review_year=2022") == other_year_files

    files_before = stored_files(lakehouse.silver_path), stored_files(
        lakehouse.quarantine_path
    )
    assert not load(lakehouse, 2, raw(spark, make_record(review_time="4 1, 2023")))
    assert load(lakehouse, 3, raw(spark))
    assert (
        stored_files(lakehouse.silver_path),
        stored_files(lakehouse.quarantine_path),
    ) == files_before


def test_load_after_refresh_keeps_layer_row_counts_reconciled(spark, lakehouse):
    refresh_from_records(raw(spark, make_record()), lakehouse, RUN, LEXICON)
    load(lakehouse, 1, raw(spark, make_record(helpful=[9]), make_record(asin="P2")))
    assert [
        table.read().count()
        for table in (lakehouse.bronze, lakehouse.silver, lakehouse.quarantine)
    ] == [3, 2, 1]


def test_partially_committed_load_is_applied_exactly_once_on_retry(spark, lakehouse):
    batch_df = raw(spark, make_record(), make_record())
    with stopping_at_move(4):
        load(lakehouse, 1, batch_df)
    assert lakehouse.silver.exists() != lakehouse.quarantine.exists()
    load(lakehouse, 1, batch_df)
    assert (lakehouse.silver.read().count(), lakehouse.quarantine.read().count()) == (
        1,
        1,
    )


def test_merge_ignores_stale_changes(spark, lakehouse):
    build_silver(
        raw(spark, make_record(), make_record(asin="P2")), lakehouse, RUN, LEXICON
    )
    invalid_changes = [change(5, "upsert", 9, overall=0.0), change(6, "patch", 9)]

    merge(
        lakehouse,
        change(3, "upsert", 5, overall=2.0),
        change(4, "delete", 5, asin="P2"),
        *invalid_changes,
        *invalid_changes,
    )
    merge(
        lakehouse,
        change(1, "upsert", 4, overall=3.0),
        change(2, "upsert", 4, asin="P2"),
        *invalid_changes,
        number=1,
    )

    assert values(lakehouse.silver.read(), "product_id", "star_rating") == [("P1", 2)]
    expected_reasons = [(5, "accepted_values_violation"), (6, "unknown_change_type")]
    assert (
        values(lakehouse.rejected_changes.read(), "change_id", "rejection_reason")
        == expected_reasons
    )


@pytest.mark.parametrize(
    "layout",
    [
        FLAT_LAYOUT,
        MONTHLY_LAYOUT,
        Layout(silver=("star_rating",), fact=("review_date",)),
    ],
)
def test_merge_updates_all_marts(spark, lakehouse, awkward, layout):
    snapshot = Snapshot(spark, awkward)
    lakehouse = replace(lakehouse, layout=layout)
    refresh_from_records(snapshot.raw, lakehouse, RUN, LEXICON)
    merge_changes(snapshot.table("review_changes"), lakehouse, RUN, LEXICON)
    assert_gold_consistent_with_silver(lakehouse)


def test_merge_is_idempotent_and_drops_empty_groups(spark, lakehouse):
    refresh_from_records(
        raw(spark, make_record(), make_record(asin="P2", category="Toys")),
        lakehouse,
        RUN,
        LEXICON,
    )
    for _ in range(2):
        merge(
            lakehouse,
            change(1, "upsert", 1, review_time="5 5, 2022"),
            change(2, "delete", 1, asin="P2"),
        )
        daily_df = lakehouse.mart("daily_review_metrics").read()
        assert values(daily_df, "review_date", "category", "total_reviews") == [
            (date(2022, 5, 5), "kitchen", 1)
        ]
    assert_gold_consistent_with_silver(lakehouse)


def test_quarantine_replay_releases_repaired_reviews_once(spark, lakehouse):
    bad_date_record = make_record(review_time="soon")
    unrepairable_records = [
        bad_date_record | {"asin": "P2", "overall": 8.0},
        bad_date_record | {"unix_review_time": 0},
    ]
    refresh_from_records(
        raw(spark, bad_date_record, bad_date_record, *unrepairable_records),
        lakehouse,
        RUN,
        LEXICON,
    )

    assert values(replay_quarantine(lakehouse, RUN, LEXICON), "released") == [
        False,
        False,
        True,
    ]
    assert values(replay_quarantine(lakehouse, RUN, LEXICON), "released") == [
        False,
        False,
    ]

    assert values(
        lakehouse.silver.read(), "review_date", "review_week", "sentiment_label"
    ) == [(date(2023, 3, 9), 10, "positive")]
    expected_reasons = [
        "accepted_values_violation",
        "duplicate_review_id",
        "missing_critical_fields",
    ]
    assert values(lakehouse.quarantine.read(), "rejection_reason") == expected_reasons
    assert_gold_consistent_with_silver(lakehouse)


def test_merged_change_takes_precedence_over_quarantined_record(spark, lakehouse):
    bad_date_records = [
        make_record(asin=asin, review_time="soon") for asin in ("P1", "P2")
    ]
    load(lakehouse, 1, raw(spark, *bad_date_records))
    merge(
        lakehouse,
        change(1, "upsert", 1, overall=4.0),
        change(2, "delete", 1, asin="P2"),
    )

    load(lakehouse, 2, raw(spark, make_record(overall=3.0)))
    replay_quarantine(lakehouse, RUN, LEXICON)

    assert values(lakehouse.silver.read(), "product_id", "star_rating") == [("P1", 4)]
    assert lakehouse.quarantine.read().count() == 3


def test_full_refresh_resets_applied_changes(spark, lakehouse):
    for day, rating in [(9, 1), (2, 2)]:
        build_silver(raw(spark, make_record()), lakehouse, RUN, LEXICON)
        merge(lakehouse, change(day, "upsert", day, overall=float(rating)))
        assert values(lakehouse.silver.read(), "star_rating") == [rating]


def test_erasure_deletes_reviewer_from_every_layer(spark, lakehouse):
    other_records = [
        make_record(reviewer_id=reviewer_id) for reviewer_id in (None, " U1", "u1")
    ]
    refresh_from_records(
        raw(spark, make_record(), make_record(), *other_records),
        lakehouse,
        RUN,
        LEXICON,
    )
    merge(lakehouse, change(1, "patch", 1))
    requests_df = spark.createDataFrame(
        [("U1",), ("U1",), (None,), ("nobody",)], "reviewer_id string"
    )

    assert erase_reviewers(requests_df, lakehouse) == {
        "bronze": 2,
        "silver": 1,
        "quarantine": 1,
        "rejected_changes": 1,
    }
    assert not any(erase_reviewers(requests_df, lakehouse).values())

    assert values(lakehouse.bronze.read(), "reviewer_id") == [None, " U1", "u1"]
    assert values(lakehouse.quarantine.read(), "user_id") == [None]
    assert values(lakehouse.mart("fact_reviews").read(), "user_id") == [" U1", "u1"]
    assert_gold_consistent_with_silver(lakehouse)


def test_repeated_merge_with_new_run_id_rewrites_no_files(spark, lakehouse):
    refresh_from_records(
        raw(spark, make_record(), make_record(asin="P2")), lakehouse, RUN, LEXICON
    )
    changes = [
        change(1, "upsert", 1, overall=1.0),
        change(2, "delete", 1, asin="P2"),
        change(3, "upsert", 1, asin="P3"),
    ]
    merge(lakehouse, *changes, change(4, "patch", 1))
    files_before = list_all_table_files(lakehouse)

    merge_changes(
        make_dataframe(spark, "review_changes", changes),
        lakehouse,
        replace(RUN, run_id="again", batch_no=7),
        LEXICON,
    )
    assert list_all_table_files(lakehouse) == files_before

    merge(lakehouse, change(5, "upsert", 2, asin="P3"), number=8)
    assert values(lakehouse.applied_changes.read(), "row_state") == [
        "deleted",
        "updated",
        "updated",
    ]


def test_schema_evolution_adds_new_column_to_bronze_silver_and_quarantine(
    spark, lakehouse
):
    refresh_from_records(
        raw(spark, make_record(), make_record(asin=None)), lakehouse, RUN, LEXICON
    )
    layers = (lakehouse.bronze, lakehouse.silver, lakehouse.quarantine)
    expected_columns = [{*table.read().columns, "colour"} for table in layers]

    load(
        lakehouse,
        2,
        raw(
            spark, make_record(asin="P2"), make_record(asin="P3", overall=9.0)
        ).withColumn("colour", lit("red")),
    )
    merge(lakehouse, change(1, "upsert", 1, overall=1.0))
    replay_quarantine(lakehouse, RUN, LEXICON)

    assert [values(table.read(), "colour") for table in layers] == [
        [None, None, "red", "red"],
        *[[None, "red"]] * 2,
    ]
    assert [
        set(table.read().columns) ^ expected
        for table, expected in zip(layers, expected_columns)
    ] == [set()] * 3


def test_batch_can_be_reloaded_after_full_refresh(spark, lakehouse):
    load(lakehouse, 1, raw(spark, make_record(asin="P2")))
    refresh_from_records(raw(spark, make_record()), lakehouse, RUN, LEXICON)
    assert load(lakehouse, 1, raw(spark, make_record(asin="P2")))
    assert values(lakehouse.silver.read(), "product_id") == ["P1", "P2"]


def test_erased_reviewer_is_not_reingested_and_update_cycle_is_idempotent(
    spark, lakehouse
):
    raw_df = raw(spark, make_record(), make_record(reviewer_id="U2"))
    refresh_from_records(raw_df, lakehouse, RUN, LEXICON)
    batch_df = raw(
        spark,
        make_record(asin="P2"),
        make_record(overall=None),
        make_record(reviewer_id=None),
    )
    changes_df = make_dataframe(
        spark,
        "review_changes",
        [change(1, "upsert", 1), change(2, "upsert", 1, reviewer_id="U3")],
    )
    inputs = raw(spark, make_record()), batch_df, changes_df

    run_update_cycle(*inputs, lakehouse, replace(RUN, batch_no=1), LEXICON)
    files_before = list_all_table_files(lakehouse)
    run_update_cycle(
        *inputs, lakehouse, replace(RUN, run_id="again", batch_no=1), LEXICON
    )

    assert list_all_table_files(lakehouse) == files_before and values(
        lakehouse.bronze.read(), "reviewer_id"
    ) == [None, "U2"]
    assert values(lakehouse.silver.read(), "user_id") == ["U2", "U3"]
    assert values(lakehouse.quarantine.read(), "user_id") == [None]
    refresh_from_records(raw_df, lakehouse, RUN, LEXICON)
    assert values(lakehouse.silver.read(), "user_id") == ["U2"]


def test_single_change_rewrites_at_most_one_file_per_table_and_aggregates_incrementally(
    spark, lakehouse, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reviews = [
        make_record(
            reviewer_id=f"U{n}", asin=f"P{n}", review_time=f"{n % 6 + 1} 1, 2023"
        )
        for n in range(60)
    ]
    refresh_from_records(raw(spark, *reviews).repartition(6), lakehouse, RUN, LEXICON)
    aggregated_row_counts = []
    original_totals = marts.totals
    monkeypatch.setattr(
        marts,
        "totals",
        lambda df, *args: aggregated_row_counts.append(df.count())
        or original_totals(df, *args),
    )

    for apply_update in (
        lambda: merge(
            lakehouse, change(1, "upsert", 1, **reviews[1] | {"overall": 1.0})
        ),
        lambda: load(lakehouse, 1, raw(spark, reviews[2] | {"helpful": [9]})),
        lambda: erase_reviewers(raw(spark, reviews[3]), lakehouse),
    ):
        files_before = list_all_table_files(lakehouse)
        apply_update()
        assert all(
            len(files_before[path] - files_after) <= 1
            for path, files_after in list_all_table_files(lakehouse).items()
        )
    large_tables = (lakehouse.bronze, lakehouse.silver, lakehouse.mart("fact_reviews"))
    assert (
        all(len(files_before[table.path]) > 3 for table in large_tables)
        and 0 < max(aggregated_row_counts) <= 2
    )
    assert_gold_consistent_with_silver(lakehouse)


def test_merge_updates_mart_stored_without_intermediate_aggregates(spark, lakehouse):
    build_silver(
        raw(spark, make_record(), make_record(asin="P2")), lakehouse, RUN, LEXICON
    )
    daily_mart = lakehouse.mart("daily_review_metrics")
    daily_mart.overwrite(marts.daily_review_metrics(lakehouse.silver.read()))
    for day, rating, expected_avg in [(1, 2.0, 3.5), (2, 1.0, 3.0)]:
        merge(lakehouse, change(day, "upsert", day, overall=rating))
        assert values(daily_mart.read(), "total_reviews", "avg_rating") == [
            (2, expected_avg)
        ]


def test_rescore_matches_full_refresh_with_new_lexicon(spark, lakehouse):
    raw_df = raw(
        spark,
        make_record(review_text="Bad!"),
        make_record(review_text="Bad", overall=9.0),
        make_record(review_text="Hm"),
    )
    refresh_from_records(raw_df, lakehouse, RUN, LEXICON)
    new_lexicon = InlineLexicon({"bad": 30}, {})

    assert rescore(lakehouse, new_lexicon) == 1
    files_before = list_all_table_files(lakehouse)
    assert (
        rescore(lakehouse, new_lexicon) == 0
        and list_all_table_files(lakehouse) == files_before
    )

    full_refresh_df = triage(raw_df, RUN, new_lexicon)
    assert_same_rows(lakehouse.silver.read(), curated(full_refresh_df))
    assert_same_rows(lakehouse.quarantine.read(), filter_rejected(full_refresh_df))
    assert_gold_consistent_with_silver(lakehouse)
