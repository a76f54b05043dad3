"""Inspect stored tables: existence checks, control totals, previews and fingerprints."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    lit,
    struct,
    to_json,
    trim,
    xxhash64,
)

from starsift.concurrency import run_concurrently
from starsift.functions.numbers import sum_or_zero
from starsift.operators.joins import lookup, union_all
from starsift.operators.marts import MARTS
from starsift.operators.ordering import top_per_group
from starsift.sources.json_feed import parse_reviews, read_lines_with_position
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.tables import Table


def gold_tables(lakehouse: Lakehouse) -> dict[str, Table]:
    """Return the six marts, keyed by name."""
    return {name: lakehouse.mart(name) for name in MARTS}


def published_tables(lakehouse: Lakehouse) -> dict[str, Table]:
    """Return the tables downstream of the quality gates (silver, quarantine and the marts), keyed by name."""
    return {
        "silver": lakehouse.silver,
        "quarantine": lakehouse.quarantine,
        **gold_tables(lakehouse),
    }


def all_tables(lakehouse: Lakehouse) -> dict[str, Table]:
    """Return all nine tables, keyed by name."""
    return {"bronze": lakehouse.bronze, **published_tables(lakehouse)}


def row_counts(tables: Mapping[str, Table]) -> DataFrame:
    """Report whether each ``layer`` is ``present`` and its ``row_count``, which is null for a missing table."""

    def count_rows(table: Table) -> DataFrame:
        if table.exists():
            return table.read().selectExpr("true AS present", "count(*) AS row_count")
        return table.spark.sql(
            "SELECT false AS present, CAST(NULL AS BIGINT) AS row_count"
        )

    return _describe_each(tables, "layer", count_rows)


def control_totals(tables: Mapping[str, Table]) -> DataFrame:
    """Return each table's ``row_count`` and the number of ``reviews`` it represents."""
    return _describe_each(tables, "table_name", lambda table: _totals(table.read()))


def detailed_totals(tables: Mapping[str, Table]) -> DataFrame:
    """Return control totals plus distinct ``reviewers`` and curated ``helpful_votes``, where available."""

    def compute_totals(table: Table) -> DataFrame:
        df = table.read()
        null_col = lit(None).cast("bigint")
        reviewer_aggs = [
            countDistinct(name)
            for name in ("user_id", "reviewer_id")
            if name in df.columns
        ]
        vote_aggs = [
            sum_or_zero(name)
            for name in ("helpful_votes", "total_helpful_votes")
            if name in df.columns
        ]
        vote_aggs = [] if "rejection_reason" in df.columns else vote_aggs
        extras = [*reviewer_aggs, null_col][0].alias("reviewers"), [
            *vote_aggs,
            null_col,
        ][0].alias("helpful_votes")
        return _totals(df, extras=extras)

    return _describe_each(tables, "table_name", compute_totals)


def mart_totals(lakehouse: Lakehouse) -> DataFrame:
    """Return each mart's control totals and its number of ``categories``."""

    def compute_totals(table: Table) -> DataFrame:
        return _totals(table.read(), "category").agg(
            sum_or_zero("row_count").alias("row_count"),
            count("category").alias("categories"),
            sum_or_zero("reviews").alias("reviews"),
        )

    return _describe_each(gold_tables(lakehouse), "table_name", compute_totals)


def stale_row_counts(tables: Mapping[str, Table], run_id: str) -> DataFrame:
    """Return each table's ``row_count`` and ``stale_rows`` from other runs (null if it has no run id column)."""

    def count_stale_rows(table: Table) -> DataFrame:
        df = table.read()
        stale_count = (
            count_if(~col("run_id").eqNullSafe(run_id))
            if "run_id" in df.columns
            else lit(None)
        )
        return df.agg(
            count("*").alias("row_count"),
            stale_count.cast("bigint").alias("stale_rows"),
        )

    return _describe_each(tables, "table_name", count_stale_rows)


def run_ids(tables: Mapping[str, Table]) -> DataFrame:
    """Return each table's ``row_count``, ``unstamped_rows``, number of distinct ``run_ids`` and maximum ``run_id``."""

    def summarize_run_ids(table: Table) -> DataFrame:
        return table.read().selectExpr(
            "count(*) AS row_count",
            "count_if(coalesce(run_id, '') = '') AS unstamped_rows",
            "count(DISTINCT run_id) AS run_ids",
            "max(run_id) AS run_id",
        )

    return _describe_each(tables, "table_name", summarize_run_ids)


def fingerprints(tables: Mapping[str, Table]) -> DataFrame:
    """Return each table's ``row_count`` and an order-independent ``fingerprint`` of its rows."""

    def compute_fingerprint(table: Table) -> DataFrame:
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
        return table.read().agg(
            count("*").alias("row_count"), sum_or_zero(row_hash).alias("fingerprint")
        )

    return _describe_each(tables, "table_name", compute_fingerprint)


def preview(table: Table, order_by: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows of a stored table, sorted by ``order_by``."""
    return table.read().orderBy(*order_by).limit(limit)


def preview_feed(spark: SparkSession, path: str, limit: int = 5) -> DataFrame:
    """Return each JSON file's first records in the bronze schema, with ``record_no`` and a ``file_records`` count."""
    lines_df = read_lines_with_position(spark, path).where(trim("line_text") != "")
    first_lines_df = top_per_group(
        lines_df, ["source_file"], ["place"], limit, "record_no"
    ).drop("place")
    counts_df = lines_df.groupBy("source_file").agg(count("*").alias("file_records"))
    return parse_reviews(lookup(first_lines_df, counts_df, ["source_file"]))


def sample_per_group(
    table: Table, group_col: str, columns: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows per ``group_col`` value, sorted by ``columns`` and numbered in ``example_no``."""
    return top_per_group(
        table.read(), [group_col], columns, limit, "example_no"
    ).select(group_col, "example_no", *columns)


def _totals(df: DataFrame, *grain: str, extras: Sequence[Column] = ()) -> DataFrame:
    count_cols = [
        name
        for name in ("total_reviews", "negative_review_count")
        if name in df.columns
    ]
    review_count = sum_or_zero(count_cols[0]) if count_cols else count("*")
    return df.groupBy(*grain).agg(
        count("*").alias("row_count"), review_count.alias("reviews"), *extras
    )


def _describe_each(
    tables: Mapping[str, Table], label_col: str, describe: Callable[[Table], DataFrame]
) -> DataFrame:
    def describe_with_label(name: str) -> DataFrame:
        return describe(tables[name]).select(lit(name).alias(label_col), "*")

    spark = next(iter(tables.values())).spark
    return union_all(
        run_concurrently(
            spark, *(partial(describe_with_label, name) for name in tables)
        )
    )
