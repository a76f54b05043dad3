"""Tests for evaluating empty, multi-pass and oversized expectation suites."""

import pytest

from starsift.quality.expectations import MAX_RULES, evaluate_expectations
from tests.support import values


def make_upper_bound_rules(spark, num_rules):
    """Build range rules where rule n checks ``id <= n`` with a maximum failure rate of 25%."""
    return spark.range(num_rules).selectExpr(
        "id AS rule_id",
        "'id' AS field_name",
        "'range' AS check_type",
        "double(NULL) AS min_value",
        "double(id) AS max_value",
        "CAST(NULL AS array<string>) AS allowed_values",
        "0.25D AS max_fail_rate",
    )


@pytest.mark.parametrize("rules_per_pass", [1, 3, 200])
def test_results_are_independent_of_pass_count(spark, rules_per_pass):
    results_df = evaluate_expectations(
        spark.range(4), make_upper_bound_rules(spark, 4), rules_per_pass
    )
    assert values(results_df) == [
        (0, 4, 3, "failed"),
        (1, 4, 2, "failed"),
        (2, 4, 1, "passed"),
        (3, 4, 0, "passed"),
    ]


def test_empty_suite_returns_no_rows(spark):
    assert (
        evaluate_expectations(
            spark.range(4), make_upper_bound_rules(spark, 0)
        ).collect()
        == []
    )


def test_suite_exceeding_max_rules_is_rejected(spark):
    with pytest.raises(ValueError, match="at most 10,000"):
        evaluate_expectations(
            spark.range(4), make_upper_bound_rules(spark, MAX_RULES + 1)
        )
