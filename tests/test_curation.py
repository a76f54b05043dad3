"""Tests for column mapping, cleaning, deduplication, validation rules, quality gates and marts on small datasets."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from starsift.operators import gates, marts, rules
from starsift.operators.conform import canonicalize, clean
from starsift.operators.curation import (
    classify,
    curated,
    filter_curated,
    list_violations,
    filter_rejected,
    screen,
)
from starsift.operators.dedupe import RANKING_COLUMNS, mark_latest, split_duplicates
from starsift.operators.joins import union_all
from starsift.operators.lineage import Run
from starsift.snapshot import RUN, TODAY, Snapshot
from tests.awkward import EDGE_CASE_VALUES
from tests.support import LEXICON, assert_same_rows, raw, make_record, values

EDGE_CASE_FIELDS = st.fixed_dictionaries(
    {},
    optional={name: st.sampled_from(cases) for name, cases in EDGE_CASE_VALUES.items()},
)


def classify_records(spark, *records):
    return classify(screen(raw(spark, *records), TODAY), LEXICON)


def test_optional_columns_get_defaults(spark):
    raw_df = raw(spark, make_record()).drop(
        "title", "summary", "helpful", "verified", "category"
    )
    columns = (
        "product_title",
        "review_title",
        "helpful_votes",
        "verified_purchase",
        "category",
    )
    assert values(clean(canonicalize(raw_df)), *columns) == [
        ("unknown", "", 0, False, "unknown")
    ]


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(ValueError, match="asin, overall"):
        canonicalize(
            raw(spark, make_record()).drop("overall").withColumnRenamed("asin", "ASIN")
        )


def test_clean_adds_derived_columns_and_is_idempotent(spark):
    dirty_record = make_record(
        review_text=" Two\t\nwords 👍 ",
        summary=" Hi ",
        title="  ",
        review_time="1 1, 2021",
    )
    cleaned_df = clean(canonicalize(raw(spark, dirty_record), category=" Toys "))
    expected = {
        **{
            "review_text": "Two words 👍",
            "review_title": "Hi",
            "product_title": "",
            "category": "toys",
        },
        **{"review_length": 11, "title_length": 2, "helpful_vote_ratio": 2 / 11},
        **{"review_year": 2021, "review_month": 1, "review_week": 53},
    }
    assert cleaned_df.select(*expected).first().asDict() == expected
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_deduplication_key_is_whitespace_sensitive_and_ignores_rating(spark):
    classified_df = classify_records(
        spark,
        make_record(),
        make_record(review_text="Very  good price."),
        make_record(overall=1.0),
    )
    assert values(classified_df, "rejection_reason", "star_rating") == [
        (None, 5),
        (None, 5),
        (rules.DUPLICATE, 1),
    ]


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"review_time": "3 10, 2023"}, {"helpful": [9]}),
        ({"overall": 1.0}, {"review_time": None}),
        ({"helpful": [3], "overall": 1.0}, {}),
        ({"overall": -1.0}, {"overall": None}),
        ({"summary": "Z"}, {"summary": "a"}),
        ({"verified": "no"}, {}),
    ],
)
def test_deduplication_keeps_top_ranked_record(spark, winner, loser):
    records = [
        make_record(**loser),
        make_record(**winner, source_file="winner"),
        make_record(**loser),
    ]
    deduplicated_df, duplicates_df = split_duplicates(
        clean(canonicalize(raw(spark, *records)))
    )
    assert values(deduplicated_df, "source_file") == ["winner"]
    assert duplicates_df.count() == 2


def test_deduplication_requires_only_id_and_date(spark):
    rows = [("r1", "2020-01-01"), ("r1", "2020-02-01"), ("r2", "2020-01-01")]
    deduplicated_df, duplicates_df = split_duplicates(
        spark.createDataFrame(rows, "review_id string, review_date string")
    )
    assert (values(deduplicated_df), values(duplicates_df)) == (rows[1:], rows[:1])


def test_skew_handling_does_not_change_deduplication_result(spark, awkward):
    reviews_df = (
        Snapshot(spark, awkward)
        .screened()
        .select("review_id", *RANKING_COLUMNS)
        .repartition(5)
    )
    skewed_ids = values(
        reviews_df.groupBy("review_id").count().where("count > 2"), "review_id"
    )
    assert_same_rows(mark_latest(reviews_df, skewed_ids), mark_latest(reviews_df, []))


def test_valid_duplicate_is_rejected_when_latest_record_is_invalid(spark):
    classified_df = classify_records(
        spark,
        make_record(overall=9.0, review_time="4 1, 2023"),
        make_record(overall=4.0),
    )
    assert values(classified_df, "rejection_reason") == [
        rules.BAD_VALUES,
        rules.DUPLICATE,
    ]


def test_rejection_reason_is_first_violated_rule(spark):
    cases = [
        (
            {
                "overall": 5.9,
                "reviewer_id": "",
                "review_time": "1 1, 2025",
                "verified": "maybe",
            },
            None,
        ),
        ({"asin": None, "overall": 0.0}, rules.MISSING_FIELDS),
        ({"review_text": " \t"}, rules.MISSING_FIELDS),
        ({"review_time": "02 30, 2011"}, rules.MISSING_FIELDS),
        ({"overall": 0.9, "review_time": "1 1, 2999"}, rules.BAD_VALUES),
        ({"helpful": [-1, 0], "overall": None}, rules.BAD_VALUES),
        ({"review_time": "1 2, 2025"}, rules.FUTURE_DATE),
        ({"overall": None}, rules.NULL_CRITICAL),
    ]
    classified_df = classify_records(
        spark,
        *(
            make_record(**fields, unix_review_time=n)
            for n, (fields, _) in enumerate(cases)
        )
    )
    assert values(
        classified_df, "unix_review_time", "rejection_reason", "sentiment_label"
    ) == [
        (n, reason, None if reason == rules.MISSING_FIELDS else "positive")
        for n, (_, reason) in enumerate(cases)
    ]


def test_all_violations_are_listed_unless_fields_are_missing(spark):
    invalid_record = make_record(overall=0.0, review_time="1 1, 2999")
    violations_df = list_violations(
        raw(spark, invalid_record, invalid_record | {"asin": None}), TODAY
    )
    expected = [
        (rules.BAD_VALUES, True),
        (rules.FUTURE_DATE, False),
        (rules.MISSING_FIELDS, True),
    ]
    assert values(violations_df, "rule_name", "is_first") == expected


def test_single_pass_validation_matches_sequential_rules(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    deduplicated_df, duplicates_df = split_duplicates(clean(canonicalize(snapshot.raw)))
    valid_df, rejected_dfs = deduplicated_df, []
    for rule in rules.review_rules(TODAY):
        valid_df, invalid_df = rules.split_by_rule(valid_df, rule)
        rejected_dfs.append(rules.tag_rejected(invalid_df, rule.name, RUN))
    quarantine_df = union_all(
        [*rejected_dfs, rules.tag_rejected(duplicates_df, rules.DUPLICATE, RUN)]
    )

    single_pass_df = classify(snapshot.screened())
    columns = ("review_id", *RANKING_COLUMNS)
    assert values(
        filter_rejected(single_pass_df), *columns, "rejection_reason"
    ) == values(quarantine_df, *columns, "rejection_reason")
    assert values(curated(single_pass_df), *columns) == values(
        rules.exclude_rejected(deduplicated_df, union_all(rejected_dfs)), *columns
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(EDGE_CASE_FIELDS, min_size=5, max_size=25))
def test_each_record_is_classified_once_regardless_of_input_order(
    spark, field_overrides
):
    records = [make_record(**fields) for fields in [{}, *field_overrides]]
    columns = ("review_id", "rejection_reason", *RANKING_COLUMNS)
    results = values(classify_records(spark, *records), *columns)

    assert len(results) == len(records)
    assert [row[0] for row in results if row[1] != rules.DUPLICATE] == sorted(
        {row[0] for row in results}
    )
    assert values(classify_records(spark, *reversed(records)), *columns) == results


def test_null_text_is_invalid_even_before_cleaning(spark):
    valid_df, invalid_df = rules.split_by_rule(
        canonicalize(raw(spark, make_record(review_text=None))),
        rules.missing_fields_rule(),
    )
    assert (valid_df.count(), invalid_df.count()) == (0, 1)


def test_rules_skip_missing_columns(spark):
    rows = [("maybe", "neutral"), ("true", "angry"), (None, None)]
    df = spark.createDataFrame(rows, "a string, sentiment_label string")

    def get_violations(rule):
        return values(rules.filter_violations(df, rule), "a")

    assert get_violations(rules.boolean_rule(df.columns, ["a", "absent"])) == ["maybe"]
    assert get_violations(rules.boolean_rule(df.columns, ["absent"])) == []
    assert get_violations(rules.accepted_values_rule(df.columns)) == ["true"]
    assert get_violations(rules.not_null_rule(df.columns)) == [None]
    assert get_violations(rules.not_null_rule(df.columns, ["absent"])) == []


def test_null_gate_errors_include_column_name(spark):
    df = spark.createDataFrame(
        [("r1", None), ("r2", 4)], "review_id string, star_rating int"
    )
    gates.require_no_nulls({"complete": df.dropna()})
    with pytest.raises(gates.QualityGateError, match=r"silver.star_rating \(1\)"):
        gates.require_no_nulls({"silver": df})
    with pytest.raises(SparkRuntimeException, match="star_rating"):
        gates.fail_on_null(df, df.columns).collect()
    with pytest.raises(SparkRuntimeException, match="star_rating"):
        gates.fail_on_null(df, df.columns).count()


def test_reconciliation_detects_missing_row(spark):
    source_df = screen(
        raw(spark, make_record(), make_record(), make_record(asin=None)), TODAY
    )
    silver_df = filter_curated(source_df)
    quarantine_df = filter_rejected(classify(source_df))
    gates.require_reconciled(source_df, silver_df, quarantine_df)
    with pytest.raises(gates.QualityGateError, match="source_rows=3.*curated_rows=0"):
        gates.require_reconciled(source_df, silver_df.limit(0), quarantine_df)


def test_marts_have_expected_aggregates_and_grain(spark):
    silver_df = classify_records(
        spark,
        make_record(review_text="Great."),
        make_record(review_text="Here.", overall=3.0, helpful=[1]),
        make_record(review_text="Bad box.", overall=5.0, helpful=None, title="Other"),
    ).withColumn("run_id", lit("run"))
    assert values(marts.daily_review_metrics(silver_df)) == [
        (date(2023, 3, 9), "kitchen", 3, 4.3333, 0.0333, 3)
    ]
    assert values(marts.category_sentiment_summary(silver_df)) == [
        ("kitchen", 3, 4.3333, 0.0333, 1, 1, 1)
    ]
    assert values(marts.negative_theme_summary(silver_df)) == [
        ("kitchen", "packaging", 1)
    ]
    assert values(marts.product_review_summary(silver_df)) == [
        ("P1", "Kettle", "kitchen", 2, 4.0, 1.5, 0.4),
        ("P1", "Other", "kitchen", 1, 5.0, 0.0, -0.7),
    ]
    for name, build_mart in marts.MARTS.items():
        assert (
            tuple(build_mart(silver_df).columns[: len(marts.GRAINS[name])])
            == marts.GRAINS[name]
        )


def test_run_generates_unique_id_and_requires_time_zone():
    assert Run("feed").run_id != Run("feed").run_id
    with pytest.raises(ValueError, match="time zone"):
        Run("feed", clock=datetime(2025, 1, 1))
