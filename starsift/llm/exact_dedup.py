"""Exact deduplication using an extendible hash index on shared storage.

Based on Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing" (1979). Each text is keyed by a 64-bit hash. The
directory maps key prefixes to buckets; an oversized bucket splits on the next bit, and the directory doubles when the
split exceeds its global depth. One task owns each bucket's key range. It resolves hash collisions by chaining and
comparing the text bytes, so correctness never depends on the hash.

Splitting cannot separate duplicates. A hot key with too many bytes is therefore spread over overflow pages, each in
its own partition, and a small second pass deduplicates entries across pages.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starsift.llm.ragged import RaggedArray, lengths_to_offsets
from starsift.operators.joins import lookup
from starsift.shipping import ship_package
from starsift.sources import files
from starsift.sources.scratch import Staging, scratch_folder

BUCKET_BYTES = 32 << 20

# These limit the broadcast size. Beyond _MAX_BUCKETS, buckets grow instead; tasks stream them, so any size works.
_MAX_BUCKETS = 1 << 17
_OVERFLOW_DIVISOR = 4
_SPARE_BITS = 3
_ROW_OVERHEAD = 64

_DIRECTORY_FILE = "directory.json"


@dataclass(frozen=True)
class HashDirectory:
    """Extendible hash directory: ``buckets[slot]`` is the bucket for keys whose ``depth``-bit prefix is ``slot``."""

    depth: int
    buckets: np.ndarray

    @classmethod
    def grown_for(cls, range_bytes: np.ndarray, capacity: int) -> Self:
        """Build a directory by splitting buckets over ``capacity``, given the byte sizes of 2^n equal key ranges."""
        max_depth = len(range_bytes).bit_length() - 1
        cumulative_bytes = lengths_to_offsets(range_bytes)
        global_depth = 0
        buckets = np.zeros(1, np.int32)
        num_buckets = 1
        pending = [(0, 0)]
        while pending:
            prefix, local_depth = pending.pop()
            width = 1 << (max_depth - local_depth)
            if (
                local_depth == max_depth
                or cumulative_bytes[(prefix + 1) * width]
                - cumulative_bytes[prefix * width]
                <= capacity
            ):
                continue
            if local_depth == global_depth:
                global_depth = global_depth + 1
                buckets = np.repeat(buckets, 2)
            num_slots = 1 << (global_depth - local_depth - 1)
            buckets[(2 * prefix + 1) * num_slots : (2 * prefix + 2) * num_slots] = (
                num_buckets
            )
            num_buckets += 1
            pending += [
                (2 * prefix, local_depth + 1),
                (2 * prefix + 1, local_depth + 1),
            ]
        return cls(global_depth, buckets)

    def route(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key`` in the directory."""
        slots = pa.table({"slot": np.arange(len(self.buckets)), "bucket": self.buckets})
        slots = broadcast(df.sparkSession.createDataFrame(slots))
        return (
            df.withColumn("slot", _key_prefix(self.depth))
            .join(slots, "slot", "left")
            .drop("slot")
        )


@dataclass(frozen=True)
class TextIndex:
    """An index written to ``folder`` by :func:`build_index`. ``key_of`` must match the function used to build it."""

    spark: SparkSession
    folder: str
    key_of: Callable[[Column], Column] = xxhash64

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row."""
        merges = self._table("merges").select(
            col("page_entry").alias("entry"), col("entry").alias("merged")
        )
        df = lookup(
            self._table("pages").select("doc_id", "sha256", "entry"), merges, ["entry"]
        )
        df = df.withColumn("entry", coalesce(-1 - col("merged"), "entry"))
        group_stats = df.groupBy("entry").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        keep_id = coalesce("keep_id", "doc_id")
        return lookup(df, group_stats.where("group_size > 1"), ["entry"]).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
        )

    def documents(self) -> DataFrame:
        """Return exactly one row per distinct text, with all indexed columns."""
        return self._entries(lit(True)).select("row.*")

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up each row's text, returning ``doc_id``, ``known`` (whether it is indexed) and its ``keep_id``.

        Reads only the overflow entries and the buckets that these texts hash to.
        """
        buckets = np.array(
            json.loads(files.read_text(self.spark, f"{self.folder}/{_DIRECTORY_FILE}"))
        )
        probes = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        probes = probes.withColumn("key", self.key_of(col("text")).cast("long"))
        routed_probes = HashDirectory(len(buckets).bit_length() - 1, buckets).route(
            probes
        )
        bucket_ids = [
            bucket for (bucket,) in routed_probes.select("bucket").distinct().collect()
        ]

        entries = self._entries(col("owner").isin(bucket_ids))
        entries = entries.selectExpr(
            "key",
            "coalesce(row.text, '') AS text",
            "row.doc_id AS keep_id",
            "true AS known",
        )
        return (
            lookup(probes, entries, ["key", "text"])
            .select("doc_id", "known", "keep_id")
            .fillna({"known": False})
        )

    def _entries(self, bucket_filter: Column) -> DataFrame:
        bucket_entries = (
            self._table("pages")
            .where(expr("head AND NOT overflow") & bucket_filter)
            .select("key", "row")
        )
        return bucket_entries.union(
            self._table("merges").where("head").select("key", "row")
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_of: Callable[[Column], Column] = xxhash64,
) -> TextIndex:
    """Index ``docs`` by their raw ``text`` in a new ``folder``, by default in the shared scratch space.

    Among rows with identical text, the one with the largest ``doc_id`` is kept; null ids rank last. Null text is
    treated as empty. Copies of the same row each count toward ``group_size`` and share the same ``kept`` value, but
    are deduplicated in :meth:`TextIndex.documents`. All other columns, regardless of name, are stored with the kept
    rows, so select only those needed. Empty input produces an empty index. Texts are shuffled once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or scratch_folder(spark, "text-index").path
    text = coalesce("row.text", lit(""))
    keyed_df = docs.select(struct("*").alias("row")).withColumn(
        "key", key_of(text).cast("long")
    )
    with Staging(spark, "key-loads") as staging:
        size_bytes = F.sum(octet_length(text) + _ROW_OVERHEAD).alias("bytes")
        key_sizes, _ = staging.stage_evenly(keyed_df.groupBy("key").agg(size_bytes))
        directory, overflow_pages = _plan_buckets(key_sizes, bucket_bytes)
    files.write_text(
        spark, f"{folder}/{_DIRECTORY_FILE}", json.dumps(directory.buckets.tolist())
    )

    pages = _mark_duplicates(
        _partition_by_owner(keyed_df, directory, overflow_pages)
    ).select(
        "owner",
        "key",
        "entry",
        "head",
        "overflow",
        "row.doc_id",
        unhex(sha2(text, 256)).alias("sha256"),
        when(col("head"), col("row")).alias("row"),
    )
    pages.write.parquet(f"{folder}/pages")
    overflow_entries = (
        spark.read.schema(pages.schema)
        .parquet(f"{folder}/pages")
        .where("head AND overflow")
    )
    overflow_entries = overflow_entries.select(
        "key", "row", col("entry").alias("page_entry")
    )
    _mark_duplicates(overflow_entries.repartition("key")).write.parquet(
        f"{folder}/merges"
    )
    return TextIndex(spark, folder, key_of)


def _plan_buckets(
    key_sizes: DataFrame, bucket_bytes: int
) -> tuple[HashDirectory, pa.Table]:
    """Return the hash directory and the number of overflow ``pages`` per hot key, given the ``bytes`` per ``key``."""
    total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
    capacity = max(bucket_bytes, total_bytes // _MAX_BUCKETS + 1)
    is_hot_key = col("bytes") * _OVERFLOW_DIVISOR > capacity

    prefix_bits = (total_bytes // capacity).bit_length() + _SPARE_BITS
    slot_sizes = (
        key_sizes.where(~is_hot_key)
        .groupBy(_key_prefix(prefix_bits).alias("slot"))
        .agg(F.sum("bytes"))
        .toArrow()
    )
    range_bytes = np.zeros(1 << prefix_bits, np.int64)
    range_bytes[slot_sizes[0].to_numpy()] = slot_sizes[1].to_numpy()
    overflow_pages = key_sizes.where(is_hot_key).select(
        "key", ceil(col("bytes") / capacity).alias("pages")
    )
    return HashDirectory.grown_for(
        range_bytes, capacity
    ), overflow_pages.toArrow().sort_by("key")


def _partition_by_owner(
    df: DataFrame, directory: HashDirectory, overflow_pages: pa.Table
) -> DataFrame:
    """Repartition to one partition per ``owner``: a bucket, or an overflow page for rows marked ``overflow``."""
    keys, page_counts = (column.to_numpy() for column in overflow_pages.columns)
    page_offsets = directory.buckets.max() + 1 + lengths_to_offsets(page_counts)
    hot_keys = df.sparkSession.createDataFrame(
        pa.table({"key": keys, "first_page": page_offsets[:-1], "pages": page_counts})
    )
    df = directory.route(df).join(broadcast(hot_keys), "key", "left")
    page_id = col("first_page") + pmod(xxhash64("row.doc_id"), "pages")
    partition_id = coalesce(page_id, "bucket").cast("int").alias("owner")
    df = df.select("row", "key", page_id.isNotNull().alias("overflow"), partition_id)
    return df.repartitionById(int(page_offsets[-1]), "owner")


def _key_prefix(num_bits: int) -> Column:
    return shiftrightunsigned("key", 64 - num_bits) if num_bits else lit(0).cast("long")


def _mark_duplicates(partitioned_df: DataFrame) -> DataFrame:
    """Add ``entry``, an id shared by identical texts in a partition, and ``head``, true for each entry's kept row."""
    schema = (
        StructType(list(partitioned_df.schema))
        .add("entry", "long")
        .add("head", "boolean")
    )
    return partitioned_df.sortWithinPartitions("key", desc("row.doc_id")).mapInArrow(
        _scan_sorted_keys, schema
    )


def _scan_sorted_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark duplicates in a partition sorted by key, holding only the current key's collision chain in memory."""
    next_entry_id = TaskContext.get().partitionId() << 40
    current_key, chain = None, []
    for batch in batches:
        entry_ids, head_flags = [], []
        for key, text in zip(
            batch["key"].to_pylist(),
            RaggedArray.of_binary(batch["row"].field("text")).as_binary(),
        ):
            if key != current_key:
                current_key, chain = key, []
            text = text.as_py()
            entry_id = next(
                (entry_id for seen_text, entry_id in chain if seen_text == text),
                next_entry_id,
            )
            entry_ids.append(entry_id)
            head_flags.append(entry_id == next_entry_id)
            if entry_id == next_entry_id:
                chain.append((text, entry_id))
                next_entry_id += 1
        yield batch.append_column(
            "entry", pa.array(entry_ids, pa.int64())
        ).append_column("head", pa.array(head_flags))
