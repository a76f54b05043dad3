"""Checks on whole tables. Each can report its findings as a DataFrame or stop a job."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    expr,
    inline,
    isnull,
    lit,
    raise_error,
    when,
)

from starsift.functions.numbers import sum_or_zero
from starsift.operators.joins import union_all
from starsift.operators.rules import (
    CRITICAL_COLUMNS,
    DUPLICATE,
    not_null_rule,
    filter_violations,
)


class QualityGateError(ValueError):
    """A table failed a check that must hold before anything is published from it."""


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Raise, naming them all, if required columns are absent. Names are case-sensitive."""
    present = set(rows.columns)
    absent = [name for name in required if name not in present]
    if absent:
        raise QualityGateError(f"Required columns are absent: {', '.join(absent)}")


def null_report(
    tables: Mapping[str, DataFrame], columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Rows and nulls per table and column, in one pass over each table. Absent columns are skipped."""
    reports = []
    for table_name, rows in tables.items():
        counts = [
            expr(f"struct('{name}', count(1), count(1) - count(`{name}`))")
            for name in columns
            if name in rows.columns
        ]
        findings = array(*counts).cast(
            "array<struct<column_name:string,row_count:long,null_count:long>>"
        )
        totals = rows.agg(findings.alias("findings"))
        reports.append(
            totals.select(lit(table_name).alias("table_name"), inline("findings"))
        )
    return union_all(reports).withColumn("passed", col("null_count") == 0)


def require_no_nulls(
    tables: Mapping[str, DataFrame], columns: Sequence[str] = CRITICAL_COLUMNS
) -> None:
    """Raise, with the counts, if any of the tables has a null in one of the columns.

    Only offending rows are asked for, so Parquet's statistics clear a sound table without reading it.
    """
    offending = {
        name: filter_violations(rows, not_null_rule(rows.columns, columns))
        for name, rows in tables.items()
    }
    failures = [
        f"{row.table_name}.{row.column_name} ({row.null_count})"
        for row in null_report(offending, columns).collect()
        if not row.passed
    ]
    if failures:
        raise QualityGateError(f"Critical columns hold nulls: {', '.join(failures)}")


def fail_on_null(
    rows: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """The same rows, except that a null in one of the columns fails the job, whichever are read. No extra pass."""
    failures = [
        when(isnull(name), raise_error(f"Critical column {name} holds a null"))
        for name in columns
    ]
    return rows.where(coalesce(*failures, lit(True)))


def reconciliation(
    source: DataFrame, curated: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """One row showing whether every source record is in exactly one of silver and quarantine.

    Each table is counted in its own right; ``source`` needs a ``review_id``. A quarantined row with a
    ``row_count`` stands for that many.
    """
    weight = col("row_count") if "row_count" in quarantined.columns else lit(1)
    is_duplicate = col("rejection_reason").eqNullSafe(DUPLICATE)
    counts = union_all(
        [
            source.agg(
                count("*").alias("source_rows"),
                countDistinct("review_id").alias("deduped_rows"),
            ),
            curated.agg(count("*").alias("curated_rows")),
            quarantined.agg(
                sum_or_zero(when(is_duplicate, weight)).alias("duplicate_rows"),
                sum_or_zero(when(~is_duplicate, weight)).alias("rejected_rows"),
            ),
        ]
    )
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns)).withColumn(
        "balanced",
        expr(
            "deduped_rows = curated_rows + rejected_rows AND source_rows = deduped_rows + duplicate_rows"
        ),
    )


def require_reconciled(
    source: DataFrame, curated: DataFrame, quarantined: DataFrame
) -> None:
    """Raise, with the counts, unless :func:`reconciliation` balances."""
    counts = reconciliation(source, curated, quarantined).first().asDict()
    if not counts.pop("balanced"):
        _raise_count_mismatch(**counts)


def require_balanced_counts(
    source_rows: int, curated_rows: int, quarantined_rows: int
) -> None:
    """Raise, with the counts, unless the source rows equal the curated plus the quarantined ones."""
    if source_rows != curated_rows + quarantined_rows:
        _raise_count_mismatch(
            source_rows=source_rows,
            curated_rows=curated_rows,
            quarantined_rows=quarantined_rows,
        )


def _raise_count_mismatch(**counts: int) -> None:
    raise QualityGateError(
        "Row counts do not balance: "
        + ", ".join(f"{name}={n}" for name, n in counts.items())
    )
