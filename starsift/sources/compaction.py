"""Compaction of the small files that repeated loads leave in a table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, regexp_replace, struct

from starsift.operators.joins import lookup
from starsift.sources.edits import FILE_PATH
from starsift.sources.journal import Journal
from starsift.sources.tables import Table

TARGET_BYTES = 128 << 20


def list_data_files(table: Table) -> DataFrame:
    """List each data ``file`` of a table with its size in ``bytes`` and partition columns, without opening it."""
    listing = table.spark.read.format("binaryFile").load(table.path)
    return listing.select(
        col(FILE_PATH).alias("file"), col("length").alias("bytes"), *listing.columns[4:]
    )


def compact(table: Table, journal: Journal, target_bytes: int = TARGET_BYTES) -> int:
    """Compact small files into files of about ``target_bytes``, and return the number of files replaced.

    Partitions whose average file size is about half the target or more are skipped. In the rest, only files below
    that size are rewritten. Data and schema are unchanged, and the next job completes an interrupted run.
    """
    if table.is_streamed():
        raise ValueError(
            f"{table.path} belongs to a stream, whose log would not follow a compaction"
        )
    journal.recover()
    table, num_replaced = table.as_stored(), 0
    # Compacted files compress better than their inputs, so they may be small enough to need another pass.
    while table.exists() and (file_to_batch := _plan_compaction(table, target_bytes)):
        plan = table.spark.createDataFrame(
            list(file_to_batch.items()), "_file string, _batch int"
        )
        df = (
            table.read()
            .withColumn("_file", col(FILE_PATH))
            .where(col("_file").isin(*file_to_batch))
        )
        df = lookup(df, plan, ["_file"], table_rows=len(file_to_batch))
        df = df.repartitionById(max(file_to_batch.values()) + 1, "_batch").drop(
            "_file", "_batch"
        )
        with journal.update() as update:
            update.replace_files(table, file_to_batch, df)
        num_replaced += len(file_to_batch)
    return num_replaced


def _plan_compaction(table: Table, target_bytes: int) -> dict[str, int]:
    """Map each file that needs rewriting to a batch id, with one batch per output file."""
    window = Window.partitionBy("folder")
    size = col("bytes")
    listing = list_data_files(table).withColumn(
        "folder", regexp_replace("file", "/[^/]*$", "")
    )
    is_fragmented = count("*").over(window) > ceil(
        2 * F.sum(size).over(window) / target_bytes
    )
    small_files = listing.withColumn("fragmented", is_fragmented).where(
        col("fragmented") & (2 * size < target_bytes)
    )
    bin_index = floor((F.sum(size).over(window.orderBy("file")) - size) / target_bytes)
    batch_ids: dict[tuple, int] = {}
    assignments = small_files.select("file", struct("folder", bin_index)).collect()
    return {
        file: batch_ids.setdefault(bin_key, len(batch_ids))
        for file, bin_key in assignments
    }
