"""Tests for column functions with ANSI mode enabled and disabled."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sha2, struct

from starsift.functions import numbers, parsing, text, times
from tests.support import utc


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def apply_column_function(spark, function, data_type, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def check(spark, function, data_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_whole_number_truncates_and_returns_null_for_invalid_input(
    spark, either_ansi_mode
):
    cases = {5.9: 5, 0.9: 0, -0.9: 0, -1.0: -1, 2147483647.5: 2147483647}
    cases |= dict.fromkeys([1e10, float("nan"), float("-inf"), None])
    check(spark, parsing.whole_number, "double", cases)
    check(spark, parsing.whole_number, "string", {"4.5": 4, "five": None})


def test_date_parsing_accepts_only_valid_month_day_year(spark, either_ansi_mode):
    cases = {
        "03 09, 2023": date(2023, 3, 9),
        "9 3, 2011": date(2011, 9, 3),
        "2 29, 2024": date(2024, 2, 29),
    }
    invalid_dates = [
        "02 30, 2011",
        "2 29, 2023",
        "13 1, 2020",
        "3 9, 23",
        "3 9,2023",
        " 3 9, 2023",
        "3 9, 2023\n",
    ]
    check(
        spark,
        parsing.month_day_year,
        "string",
        cases | dict.fromkeys([*invalid_dates, "2023-03-09", "", None]),
    )


def test_flag_parsing_ignores_case_and_surrounding_whitespace(spark, either_ansi_mode):
    cases = {
        " TRUE\t": True,
        "y": True,
        "1": True,
        "No": False,
        "0": False,
        "maybe": None,
        "": None,
        None: None,
    }
    check(spark, parsing.flag, "string", cases)


def test_content_id_skips_nulls_and_their_separators(spark):
    ids_df = spark.range(1).select(
        parsing.content_id(lit("a"), lit(None), lit(7)), sha2(lit("a||7"), 256)
    )
    assert len(set(ids_df.first())) == 1


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\v\f\r\N{NO-BREAK SPACE}\N{EM SPACE}ab", max_size=12), min_size=30
    )
)
def test_normalize_whitespace_collapses_runs_and_is_idempotent(spark, texts):
    def build_result_struct(value):
        normalized = text.normalize_whitespace(value)
        return struct(
            normalized, text.normalize_whitespace(normalized), text.is_blank(value)
        )

    expected = [re.sub("[ \t\n\v\f\r]+", " ", value).strip(" ") for value in texts]
    assert apply_column_function(spark, build_result_struct, "string", texts) == [
        (value, value, value == "") for value in expected
    ]


def test_ngrams_span_punctuation_and_require_n_words(spark, either_ansi_mode):
    cases = {
        "It broke. Not good": ["it broke not", "broke not good"],
        "two words": [],
        "": [],
        None: None,
    }
    check(spark, lambda value: text.phrases(text.words(value), 3), "string", cases)


def test_ratios_round_half_away_from_zero(spark, either_ansi_mode):
    totals = [829, -829, 0, 1, -1, 2**53 // 10_000, *range(801, 900)]
    expected = [
        float((Decimal(total) / 800).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for total in totals
    ]
    assert expected[:2] == [1.0363, -1.0363]
    assert (
        apply_column_function(
            spark, lambda total: numbers.rounded_ratio(total, lit(800)), "long", totals
        )
        == expected
    )


def test_date_functions_use_utc(spark):
    cases = {
        utc(2024, 1, 1): date(2024, 1, 1),
        utc(1969, 12, 31, 23, 59, 59, 1): date(1969, 12, 31),
    }
    check(spark, times.utc_date, "timestamp", cases)
    check(spark, times.week_start, "date", {date(2021, 1, 1): date(2020, 12, 28)})
    assert times.end_of_day_epoch(date(2025, 1, 1)) == 1735775999
