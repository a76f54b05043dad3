"""BPE encoding with a cache for chunks that repeat across documents.

Texts are split by content-defined chunking with a rolling hash, so a passage yields the same chunks regardless of its
position. Spark counts chunks across the corpus and encodes the repeated ones once. A chunk boundary can fall inside a
word, so a window around each boundary is re-encoded and expanded until it matches the cached token ids on both sides.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, desc, explode_outer, inline

from starsift.llm.ragged import RaggedArray, concat_ranges, find_true_runs, splitmix64
from starsift.llm.texts import is_code_point_start, map_documents, text_function
from starsift.llm.tokenizer import Tokenizer
from starsift.shipping import ship_package

CHUNK_BYTES = 512
TABLE_BYTES = 8 << 20

_BATCH_BYTES = 1 << 20

# Gear hash: shift the hash left by one bit and add the byte's random value. A byte is shifted out after 16 steps.
_WINDOW = 16
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    round_trip: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, token ``ids`` and, with ``round_trip``, the ``decoded`` text.

    ``chunk_bytes`` is the average chunk size. The most frequent chunks, up to ``table_bytes`` of text, are encoded
    once for the corpus and broadcast; the rest are encoded once per batch. Neither setting affects the result. Only
    chunk fingerprints and the cached chunks are shuffled.

    Each input row produces one output row, including duplicates and rows with a null id. Null text is treated as
    empty and produces no tokens. Other columns are ignored.
    """
    chunk_cache = _build_chunk_cache(docs, tokenizer, chunk_bytes, table_bytes)
    encode_batch = partial(
        _encode_with_cache, tokenizer, chunk_cache, chunk_bytes, round_trip
    )
    schema = "ids array<int>" + ", decoded string" * round_trip
    return map_documents(
        docs, text_function(docs.sparkSession, encode_batch, schema, _BATCH_BYTES)
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``. Null or unknown token ids are skipped."""
    ship_package(encoded_df.sparkSession)
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            lengths = ids.value_lengths().fill_null(0).to_numpy()
            yield broadcast_tokenizer.value.decode(
                RaggedArray.of_lengths(ids.flatten().fill_null(-1).to_numpy(), lengths)
            )

    return encoded_df.select(
        "doc_id", arrow_udf(decode_batches, "string")("ids").alias("text")
    )


def split_content_defined_chunks(
    texts: RaggedArray, chunk_bytes: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the chunks and each text's offsets into them. A boundary depends only on the few bytes before it."""
    hashes = _GEAR_TABLE.take(texts.values)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    cut_points = np.flatnonzero(hashes[:-1] <= 0xFFFF // chunk_bytes) + 1
    text_starts = texts.offsets[np.searchsorted(texts.offsets, cut_points, "right") - 1]
    cut_points = cut_points[
        (cut_points - text_starts >= _WINDOW)
        & is_code_point_start(texts.values[cut_points])
    ]
    boundaries = np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= _WINDOW], texts.offsets
    )
    return RaggedArray(texts.values, boundaries), np.searchsorted(
        boundaries, texts.offsets
    )


def repair_chunk_boundaries(
    tokenizer: Tokenizer,
    segments: RaggedArray,
    draft_ids: RaggedArray,
    boundaries: np.ndarray,
    text_offsets: np.ndarray,
) -> RaggedArray:
    """Return each text's exact token ids by correcting the per-segment ``draft_ids`` around chunk boundaries.

    ``boundaries`` and ``text_offsets`` are the segment indices where chunks and texts start, respectively. A window
    around a boundary is accepted when the tokenizer library's encoding of it starts and ends with the draft ids of its
    first and last segments.
    """
    text_idx = np.searchsorted(text_offsets, boundaries, "right") - 1
    text_starts = text_offsets[text_idx]
    text_ends = text_offsets[text_idx + 1]
    radius = np.ones(len(boundaries), np.int64)
    while True:
        in_window = np.zeros(len(segments) + 1, bool)
        in_window[
            concat_ranges(
                np.maximum(boundaries - radius, text_starts + 1),
                np.minimum(boundaries + radius + 1, text_ends),
            )
        ] = True
        starts, ends = find_true_runs(in_window)
        starts = starts - 1
        windows, inverse_idx = RaggedArray.of_slices(
            segments.values, segments.offsets[starts], segments.offsets[ends]
        ).distinct()
        window_ids = tokenizer.encode_by_library(windows).take(inverse_idx)

        edges_match = np.isin(starts, text_offsets) | _match_edges(
            window_ids, draft_ids.take(starts), at_end=False
        )
        edges_match &= np.isin(ends, text_offsets) | _match_edges(
            window_ids, draft_ids.take(ends - 1), at_end=True
        )
        if edges_match.all():
            break
        radius[~edges_match[np.searchsorted(starts, boundaries) - 1]] *= 2

    span_offsets = np.unique(np.concatenate([starts, ends, text_offsets]))
    row_idx = np.arange(len(span_offsets) - 1)
    row_idx[np.searchsorted(span_offsets, starts)] = len(row_idx) + np.arange(
        len(starts)
    )
    return (
        RaggedArray.stacked(draft_ids.joined(span_offsets), window_ids)
        .take(row_idx)
        .joined(np.searchsorted(span_offsets, text_offsets))
    )


class _EncodedChunks(NamedTuple):
    """Independently encoded chunks, with their token ids and per-segment token counts."""

    chunks: RaggedArray
    ids: RaggedArray
    per_segment: RaggedArray

    @classmethod
    def of(cls, tokenizer: Tokenizer, chunks: RaggedArray) -> Self:
        segments, chunk_offsets = tokenizer.segments(chunks)
        ids = tokenizer.encode_segments(segments)
        return cls(
            chunks,
            ids.joined(chunk_offsets),
            RaggedArray(ids.lengths.astype(np.int32), chunk_offsets),
        )


def _build_chunk_cache(
    docs: DataFrame, tokenizer: Tokenizer, chunk_bytes: int, table_bytes: int
) -> _EncodedChunks:
    """Encode the most frequently repeated chunks. Fingerprints are used only for selection; lookups compare bytes."""
    make_text_udf = partial(text_function, docs.sparkSession, batch_bytes=_BATCH_BYTES)
    fingerprint_udf = make_text_udf(
        partial(_fingerprint_chunks, chunk_bytes),
        "fingerprint array<long>, bytes array<long>",
    )
    counts = map_documents(docs, fingerprint_udf).select(
        inline(arrays_zip("fingerprint", "bytes"))
    )
    counts = (
        counts.groupBy("fingerprint", "bytes")
        .count()
        .where(f"count > 1 AND bytes <= {table_bytes}")
    )
    top_chunks = (
        counts.orderBy(desc("count"), "fingerprint")
        .limit(2 * table_bytes // chunk_bytes)
        .toArrow()
    )
    fingerprints = top_chunks["fingerprint"].to_numpy()[
        np.cumsum(top_chunks["bytes"].to_numpy()) <= table_bytes
    ]

    select_udf = make_text_udf(
        partial(_select_chunks, chunk_bytes, fingerprints), "chunks array<string>"
    )
    encode_udf = make_text_udf(
        partial(_encode_chunks, tokenizer),
        "chunk binary, ids binary, per_segment binary",
    )
    chunks = (
        map_documents(docs, select_udf)
        .select(explode_outer("chunks").alias("chunk"))
        .distinct()
    )
    table = (
        chunks.select(encode_udf("chunk").alias("encoded"))
        .select("encoded.*")
        .toArrow()
    )
    dtypes = (np.uint8, np.int32, np.int32)
    return _EncodedChunks(
        *(
            RaggedArray.of_binary(column.combine_chunks(), dtype)
            for column, dtype in zip(table.columns, dtypes)
        )
    )


def _fingerprint_chunks(chunk_bytes: int, texts: RaggedArray) -> list[pa.Array]:
    chunks, text_offsets = split_content_defined_chunks(texts, chunk_bytes)
    return [
        RaggedArray(values, text_offsets).as_lists()
        for values in (chunks.hashes().view(np.int64), chunks.lengths)
    ]


def _select_chunks(
    chunk_bytes: int, fingerprints: np.ndarray, texts: RaggedArray
) -> list[pa.Array]:
    """Return the batch's first occurrence of each chunk that matches ``fingerprints``, grouped by text."""
    chunks, text_offsets = split_content_defined_chunks(texts, chunk_bytes)
    selected_idx = np.sort(
        np.intersect1d(
            chunks.hashes().view(np.int64), fingerprints, return_indices=True
        )[1]
    )
    return [
        pa.LargeListArray.from_arrays(
            np.searchsorted(selected_idx, text_offsets),
            chunks.take(selected_idx).as_strings(),
        )
    ]


def _encode_chunks(tokenizer: Tokenizer, chunks: RaggedArray) -> list[pa.Array]:
    return [column.as_binary() for column in _EncodedChunks.of(tokenizer, chunks)]


def _encode_with_cache(
    tokenizer: Tokenizer,
    shared: _EncodedChunks,
    chunk_bytes: int,
    round_trip: bool,
    texts: RaggedArray,
) -> list:
    chunks, text_offsets = split_content_defined_chunks(texts, chunk_bytes)
    unique_chunks, inverse_idx = chunks.distinct()
    cache_idx = unique_chunks.places_in(shared.chunks)
    hits = np.flatnonzero(cache_idx >= 0)
    misses = np.flatnonzero(cache_idx < 0)
    encoded_misses = _EncodedChunks.of(tokenizer, unique_chunks.take(misses))
    order = np.argsort(np.concatenate([hits, misses]))[inverse_idx]
    ids = RaggedArray.stacked(
        shared.ids.take(cache_idx[hits]), encoded_misses.ids
    ).take(order)
    token_counts = RaggedArray.stacked(
        shared.per_segment.take(cache_idx[hits]), encoded_misses.per_segment
    ).take(order)

    segments, chunk_offsets = tokenizer.segments(chunks)
    draft_ids = RaggedArray.of_lengths(ids.values, token_counts.values)
    ids = repair_chunk_boundaries(
        tokenizer,
        segments,
        draft_ids,
        np.delete(chunk_offsets, text_offsets),
        chunk_offsets[text_offsets],
    )
    return [ids.as_lists(), tokenizer.decode(ids)] if round_trip else [ids.as_lists()]


def _match_edges(
    window_ids: RaggedArray, edge_ids: RaggedArray, at_end: bool
) -> np.ndarray:
    """Check whether each window starts with its ``edge_ids``, or ends with them if ``at_end`` is set."""
    lengths = np.minimum(window_ids.lengths, edge_ids.lengths)
    starts = window_ids.offsets[1:] - lengths if at_end else window_ids.offsets[:-1]
    actual_ids = RaggedArray.of_slices(window_ids.values, starts, starts + lengths)
    return np.equal(actual_ids.as_binary(), edge_ids.as_binary())
