"""Evaluate a table of user-defined data quality expectations against any DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    length,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from starsift.functions.expressions import any_of, quoted_column
from starsift.operators.joins import union_all

RULES_PER_PASS = 200
MAX_RULES = 10_000


def evaluate_expectations(
    df: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Evaluate ``rules`` against ``df`` and return ``checked_rows``, ``failed_rows`` and ``status`` per rule.

    A rule has ``rule_id``, ``field_name``, a ``check_type`` (``not_null``, ``range``, ``length`` or
    ``one_of``), ``min_value``, ``max_value``, ``allowed_values`` and a ``max_fail_rate`` tolerance. Rules that
    are incompatible with the schema are reported as ``invalid_rule``. Each scan counts failures for a batch of
    ``rules_per_pass`` rules and reads only the columns they reference. Rules are compiled into the query plan,
    so a suite of more than 10,000 raises ``ValueError``.
    """
    rule_rows = rules.take(MAX_RULES + 1)
    if len(rule_rows) > MAX_RULES:
        raise ValueError(f"Split the rules into suites of at most {MAX_RULES:,}")
    column_types = {field.name: field.dataType for field in df.schema}
    batches = (
        rule_rows[start : start + rules_per_pass]
        for start in range(0, len(rule_rows), rules_per_pass)
    )
    batch_counts = [_count_failures(df, batch, column_types) for batch in batches]
    failed = col("failed_rows")
    checked = col("checked_rows")
    within_tolerance = (failed == 0) | (
        try_divide(failed, checked) <= coalesce("max_fail_rate", lit(0.0))
    )
    status = (
        when(failed.isNull(), "invalid_rule")
        .when(within_tolerance, "passed")
        .otherwise("failed")
    )
    counts = union_all(batch_counts or [_count_failures(df, [], column_types)])
    return rules.join(counts, "rule_id", "left").select(
        "rule_id", checked, failed, status.alias("status")
    )


def _count_failures(
    df: DataFrame, rules: list[Row], column_types: Mapping[str, DataType]
) -> DataFrame:
    conditions = {
        rule.rule_id: _failure_condition(rule, column_types.get(rule.field_name))
        for rule in rules
    }
    counts = [
        struct(
            lit(rule_id).cast("bigint").alias("rule_id"),
            count_if(condition).alias("failed_rows"),
        )
        for rule_id, condition in conditions.items()
        if condition is not None
    ]
    counts_array = array(*counts).cast(
        "array<struct<rule_id:bigint,failed_rows:bigint>>"
    )
    totals = df.agg(count("*").alias("checked_rows"), counts_array.alias("counts"))
    return totals.select("checked_rows", inline("counts"))


def _failure_condition(rule: Row, data_type: DataType | None) -> Column | None:
    """Return a predicate matching rows that fail the rule, or None if the rule cannot be applied to the column."""
    if data_type is None:
        return None
    value = quoted_column(rule.field_name)
    match rule.check_type, data_type:
        case "not_null", _:
            return value.isNull()
        case "range", NumericType():
            return isnan(value) | _is_out_of_range(value, rule)
        case "length", StringType():
            return _is_out_of_range(length(value), rule)
        case "one_of", StringType():
            allowed = [item for item in rule.allowed_values or [] if item is not None]
            return value.isNotNull() & ~value.isin(allowed)
    return None


def _is_out_of_range(value: Column, rule: Row) -> Column:
    below_min = [] if rule.min_value is None else [value < rule.min_value]
    above_max = [] if rule.max_value is None else [value > rule.max_value]
    return any_of(below_min + above_max)
