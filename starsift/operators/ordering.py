"""Ranking and running aggregates that avoid shuffling an entire table or key to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starsift.functions.expressions import any_of, array_literal
from starsift.operators.joins import lookup
from starsift.operators.skew import get_shuffle_partitions
from starsift.sources.scratch import checkpoint


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to 1000, Spark applies the group limit in each map task before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= limit)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and add a consecutive, 1-based row number as the first column.

    Each sorted partition is numbered independently. Only one count per partition is collected to the
    driver, to compute the partition offsets.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    offsets, position = [], 1
    for partition_id, min_id, count in sorted(
        sorted_df.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    ):
        offsets += [position - min_id] * (partition_id + 1 - len(offsets))
        position += count
    offset = get(array_literal(offsets, "array<bigint>"), col("_slice"))
    return sorted_df.select((col("_row") + offset).alias(output_col), *df.columns)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over the preceding or following rows with the same key, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over the following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least, desc)


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, supporting skewed keys that are too large for a single task.

    Rows are evenly range-partitioned by ``keys`` and ``order_by``, so a large key spans many partitions. Each
    partition computes a local window and combines it with the same key's aggregate from other partitions. Only a
    partition's first and last key can cross its boundaries, so the carry-over table has at most two rows per partition.
    ``order_by`` must be unique within a key.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    def apply_window(
        spec: RunningAggregate,
        value: Column,
        group_by: Sequence[str],
        sort_by: Sequence[str],
    ) -> Column:
        window = Window.partitionBy(*group_by).orderBy(*map(spec.direction, sort_by))
        return spec.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partition_aggs = []
    carry_cols = {}
    result_cols = {}
    for name, spec in aggregates.items():
        carry_name = f"_beyond_{name}"
        partition_aggs.append(spec.aggregate(spec.value).alias(carry_name))
        carry_cols[carry_name] = apply_window(spec, col(carry_name), keys, ["_slice"])
        local_agg = apply_window(spec, spec.value, [*keys, "_slice"], order_by)
        result_cols[name] = spec.combine(local_agg, col(carry_name))

    carry_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*partition_aggs)
        .withColumns(carry_cols)
    )
    carry_df = carry_df.where(any_of(map(isnotnull, carry_cols)))
    joined_df = lookup(
        partitioned_df,
        carry_df,
        [*keys, "_slice"],
        table_rows=2 * get_shuffle_partitions(df.sparkSession),
    )
    return joined_df.withColumns(result_cols).drop("_slice", *carry_cols)
