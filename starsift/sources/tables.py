"""Helpers for reading and writing Parquet tables."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starsift.sources import files

# The value Spark uses for nulls in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Snappy, Spark's default codec, cannot compress hex IDs at all and compresses text far less effectively.
CODEC = "zstd"

# Placeholder values for the single partition of an empty partitioned table, so that readers infer the right types.
_PLACEHOLDERS = {"string": "none", "date": "1970-01-01"}


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance a file scan if it would leave most cores idle. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if 2 * df.rdd.getNumPartitions() < num_cores else df


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``, partitioned by the ``partition_by`` columns."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return files.any_child(self.spark, self.path) is not None

    def is_streamed(self) -> bool:
        """Return whether the table has a streaming file sink's metadata log."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self.spark.read.parquet(self.path)

    def as_stored(self) -> "Table":
        """Return this table with partition columns discovered from its folder layout, if it exists."""
        partition_cols, folder = [], self.path
        child = files.any_child(self.spark, folder)
        if child is None:
            return self
        while child and "=" in child:
            partition_cols.append(child.split("=")[0])
            folder = f"{folder}/{child}"
            child = files.any_child(self.spark, folder)
        return replace(self, partition_by=tuple(partition_cols))

    def overwrite(
        self, df: DataFrame, prepartitioned_df: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the whole table and read it back. The schema is preserved even if there are no rows.

        ``prepartitioned_df`` holds extra rows read from files partitioned like this table. They are not shuffled.
        """
        # Rebalancing writes one file per small partition and splits large partitions across many tasks.
        output_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        if prepartitioned_df is not None:
            output_df = prepartitioned_df.union(output_df)
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.path,
            mode="overwrite",
            partitionBy=list(self.partition_by) or None,
            compression=CODEC,
        )
        if self.partition_by and not self.exists():
            dtypes = dict(df.dtypes)
            folder = "/".join(
                f"{name}={_PLACEHOLDERS.get(dtypes[name], 0)}"
                for name in self.partition_by
            )
            df.drop(*self.partition_by).limit(0).write.parquet(f"{self.path}/{folder}")
        return self.spark.read.schema(df.schema).parquet(self.path)

    def replace_with(self, source_path: str) -> None:
        """Retire the whole table and move ``source_path``, which must be on the same file system, into its place."""
        if files.exists(self.spark, self.path):
            files.move(self.spark, self.path, self.new_retired_path())
        files.move(self.spark, source_path, self.path)
        if not files.exists(self.spark, f"{self.path}/_SUCCESS"):
            files.write_text(self.spark, f"{self.path}/_SUCCESS", "")

    def new_retired_path(self) -> str:
        """Return a new path for files removed from this table. They are retained until its owner expires them."""
        parent, _, name = files.qualify_path(self.spark, self.path).rpartition("/")
        return f"{parent}/_retired/{name}/{uuid.uuid4().hex}"

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.overwrite(empty_dataframe(self.spark, self.read().schema))
