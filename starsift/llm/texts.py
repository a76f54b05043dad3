"""Arrow UDF helpers for processing texts in size-bounded batches, and vectorized word splitting."""

import gc
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starsift.llm.ragged import RaggedArray, lengths_to_offsets
from starsift.shipping import ship_package

BATCH_BYTES = 2 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_function(
    spark: SparkSession,
    batch_fn: Callable[[RaggedArray], Sequence],
    fields: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a text column to a struct with the DDL schema ``fields``.

    ``batch_fn`` receives about ``batch_bytes`` of whole texts, with nulls as empty strings, and returns one array
    per field. It is pickled and broadcast, so any model it holds is deserialized once per worker and keeps its
    caches between tasks.

    If the session has no Arrow batch byte limit configured, this sets it to twice ``BATCH_BYTES``. Spark's default
    would keep several 64 MB copies per task in off-heap memory.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * BATCH_BYTES)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)
    schema = StructType.fromDDL(fields)
    pa_fields = list(to_arrow_type(schema))

    def process_batches(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrow_batch in arrow_batches:
            for texts in _iter_batches(arrow_batch, batch_bytes):
                results = [
                    _to_arrow(values, field.type)
                    for values, field in zip(broadcast_fn.value(texts), pa_fields)
                ]
                yield pa.StructArray.from_arrays(results, fields=pa_fields)
        _release_memory()

    return arrow_udf(process_batches, schema)


def map_documents(
    docs: DataFrame, text_udf: Callable[[Column | str], Column]
) -> DataFrame:
    """Apply a :func:`text_function` UDF to each row of ``docs``, returning ``doc_id`` and the UDF's output fields."""
    result_df = ensure_min_partitions(docs.select("doc_id", "text")).select(
        "doc_id", text_udf("text").alias("found")
    )
    return result_df.select("doc_id", "found.*")


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than the default parallelism. A large corpus is not shuffled."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


class Words(NamedTuple):
    """The words of a batch: their bytes, their start positions in the batch, and the offsets of each text's words."""

    spellings: RaggedArray
    starts: np.ndarray
    by_text: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return the 64-bit word hashes of each text."""
        distinct_words, codes = self.spellings.distinct()
        return RaggedArray(distinct_words.hashes()[codes], self.by_text)


def split_words(texts: RaggedArray, separators: bytes = WHITESPACE) -> Words:
    """Split each text into words on ``separators``, which must be ASCII."""
    in_word = translate_bytes(
        texts, bytes(byte not in separators for byte in range(256))
    ).values.view(bool)
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(in_word[offsets[:-1]])
    starts = offsets[word_indices]
    return Words(
        RaggedArray(texts.values, offsets).take(word_indices),
        starts,
        np.searchsorted(starts, texts.offsets),
    )


def translate_bytes(texts: RaggedArray, table: bytes) -> RaggedArray:
    """Map each byte through a 256-entry lookup table."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().translate(table), np.uint8), texts.offsets
    )


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate_bytes(texts, bytes(range(256)).lower())


def is_code_point_start(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a code point."""
    return (utf8 & 0xC0) != 0x80


def code_points(texts: RaggedArray) -> RaggedArray:
    """Decode UTF-8 texts into rows of code points."""
    codes = np.frombuffer(texts.values.tobytes().decode().encode("utf-32-le"), "<u4")
    return RaggedArray(codes, texts.where(is_code_point_start(texts.values)).offsets)


def _iter_batches(texts: pa.Array, batch_bytes: int) -> Iterator[RaggedArray]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    batch_starts = np.flatnonzero(
        np.diff(byte_offsets // batch_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(batch_starts, [*batch_starts[1:], len(texts)]):
        yield RaggedArray.of_binary(texts[start:end])


def _release_memory() -> None:
    """Garbage-collect models from earlier jobs and release unused Arrow memory, as workers are reused across tasks."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
