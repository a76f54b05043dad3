"""Restore source files from an archive table with one row per line."""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    zeroifnull,
)

from starsift.concurrency import run_concurrently
from starsift.operators.joins import lookup
from starsift.sources import files
from starsift.sources.json_feed import CHUNK_FOLDER_PREFIX, escape_file_name

CHUNK_BYTES = 512 << 20


def unpack_archive(
    lines: DataFrame, folder: str, piece_bytes: int = CHUNK_BYTES
) -> None:
    """Write ``line_text`` to one file per ``source_file`` under ``folder``, using gzip for names ending in ``.gz``.

    Files larger than ``piece_bytes`` are split into chunks in ``line_id`` order, each with the original file name.
    The first chunk goes in ``folder`` and the rest in its subfolders ``piece-1``, ``piece-2`` and so on.
    """
    spark = lines.sparkSession
    staging = files.ManagedFolder(spark, folder, "_unpacking")
    lines = _assign_chunks(lines, piece_bytes)

    def write_files(codec: str) -> None:
        codec_dir = f"{staging.path}/{codec}"
        (
            lines.where(col("source_file").endswith(".gz") == (codec == "gzip"))
            .select(
                concat_ws("-", "piece", "source_file").alias("file"),
                "line_id",
                "line_text",
            )
            .repartition("file")
            .sortWithinPartitions("file", "line_id")
            .drop("line_id")
            .write.partitionBy("file")
            .text(codec_dir, compression=codec)
        )
        run_concurrently(
            spark,
            *(
                partial(move_chunk, codec_dir, name)
                for name in files.list_children(spark, codec_dir)
            ),
        )

    def move_chunk(codec_dir: str, partition: str) -> None:
        chunk_id, file_name = unquote(partition.removeprefix("file=")).split("-", 1)
        (part_file,) = files.list_children(spark, f"{codec_dir}/{partition}")
        target_dir = (
            folder if chunk_id == "0" else f"{folder}/{CHUNK_FOLDER_PREFIX}{chunk_id}"
        )
        files.move(
            spark,
            f"{codec_dir}/{partition}/{part_file}",
            f"{target_dir}/{escape_file_name(file_name)}",
        )

    try:
        run_concurrently(
            spark, lambda: write_files("gzip"), lambda: write_files("none")
        )
    finally:
        staging.discard()


def _assign_chunks(lines: DataFrame, piece_bytes: int) -> DataFrame:
    """Assign each line a chunk id by splitting the line ids of each large file into equal ranges."""
    num_chunks = ceil(F.sum(octet_length("line_text")) / piece_bytes).alias("pieces")
    large_files = lines.groupBy("source_file").agg(
        F.min("line_id").alias("first"), F.max("line_id").alias("last"), num_chunks
    )
    large_files = large_files.where("pieces > 1")
    if not (count := large_files.count()):
        return lines.withColumn("piece", lit(0))
    chunk_id = expr(
        "floor((double(line_id) - first) / (double(last) - first + 1) * pieces)"
    )
    return lookup(lines, large_files, ["source_file"], table_rows=count).withColumn(
        "piece", zeroifnull(chunk_id)
    )
