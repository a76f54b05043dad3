"""Parquet-backed storage for streaming results and small state tables.

Each micro-batch writes only its own partitions and reads only those of earlier batches. A batch replayed after a
restart therefore overwrites its previous output, which gives exactly-once semantics.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    desc,
    explode,
    expr,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starsift.operators.ordering import top_per_group
from starsift.sources import files
from starsift.sources.tables import empty_dataframe

PERIOD = timedelta(days=30)


@dataclass(frozen=True)
class BatchLog:
    """A table with one partition per micro-batch. ``columns`` is its DDL schema."""

    spark: SparkSession
    path: str
    columns: str

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition and read it back."""
        schema = StructType.fromDDL(self.columns)
        path = f"{self.path}/batch={batch_id}"
        df.select(*schema.names).write.parquet(path, mode="overwrite")
        return self.spark.read.schema(schema).parquet(path)

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        schema = StructType.fromDDL(f"{self.columns}, batch bigint")
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def has(self, batch_id: int) -> bool:
        """Return whether a partition exists for the batch."""
        return files.exists(self.spark, f"{self.path}/batch={batch_id}")

    def read_only(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing or scanning any other partition."""
        schema = StructType.fromDDL(self.columns)
        paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )


@dataclass(frozen=True)
class DoubleBufferedState:
    """State carried between micro-batches. Writes alternate between two partitions, so no history is retained."""

    log: BatchLog

    def before(self, batch_id: int) -> DataFrame:
        """Read the previous batch's state, or return an empty DataFrame for the first batch."""
        return self.log.read_only([(batch_id - 1) % 2] if batch_id else [])

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the state as of the end of this batch and read it back."""
        return self.log.write(df, batch_id % 2)


@dataclass(frozen=True)
class TimePartitionedLog:
    """A table partitioned by time period and then by batch. ``columns`` is its DDL schema.

    ``start`` and ``end`` name two epoch-microsecond columns, and a row is written to every period in that range.
    Reads are pruned to the requested periods, so a very late record scans its own period rather than all later ones.
    """

    spark: SparkSession
    path: str
    columns: str
    start: str
    end: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows using dynamic partition overwrite."""
        output_df = df.withColumn(
            "period", explode_periods(self.start, self.end)
        ).withColumn("batch", lit(batch_id))
        writer = (
            output_df.select(*self._schema().names)
            .hint("rebalance", "period")
            .write.partitionBy("period", "batch")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all rows, once per period they span, including the ``period`` and ``batch`` partition columns."""
        return self._read([self.path])

    def during(self, intervals_df: DataFrame, before_batch_id: int) -> DataFrame:
        """Read rows from batches before ``before_batch_id`` that overlap the intervals. May include nearby rows too.

        ``intervals_df`` has two columns: start and end. The driver collects only the periods, bounded by the calendar.
        """
        intervals_df = intervals_df.toDF("since", "until").withColumn(
            "period", explode_periods("since", "until")
        )
        periods, min_start, max_end = intervals_df.agg(
            collect_set("period"), F.min("since"), F.max("until")
        ).first()
        df = self._read([f"{self.path}/period={period}" for period in periods]).where(
            col("batch") < before_batch_id
        )
        return df.where(
            (col(self.end) >= lit(min_start)) & (col(self.start) <= lit(max_end))
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return empty_dataframe(self.spark, self._schema())
        return (
            self.spark.read.schema(self._schema())
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )

    def _schema(self) -> StructType:
        return StructType.fromDDL(f"{self.columns}, period bigint, batch bigint")


def explode_periods(start_col: str, end_col: str) -> Column:
    """Explode the range between two epoch-microsecond columns into one row per period number."""
    period_micros = PERIOD // timedelta(microseconds=1)
    return explode(
        expr(
            f"sequence(`{start_col}` div {period_micros}, `{end_col}` div {period_micros})"
        )
    )


def batch_time() -> Column:
    """Return the time the current micro-batch was planned, in epoch microseconds. It is stable across replays."""
    return unix_micros(current_timestamp())


def latest_versions(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row from the latest batch for each key."""
    return top_per_group(log_df, keys, [desc("batch")], 1, "_rank").drop(
        "_rank", "batch"
    )


def foreach_batch_writer(
    df: DataFrame, handler: Callable[[DataFrame, int], None], folder: str
) -> DataStreamWriter:
    """Build a stream writer that calls ``handler`` for each micro-batch and checkpoints under ``folder``."""
    return df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", f"{folder}/progress"
    )
