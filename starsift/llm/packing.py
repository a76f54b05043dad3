"""Pack tokenized documents into training sequences with best-fit decreasing and a swap-based local search.

Best-fit decreasing leaves many sequences a few tokens short. The local search swaps documents between these
sequences whenever that increases the sum of squared sequence lengths, which gradually empties the shortest ones.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    collect_list,
    concat,
    explode,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from starsift.functions.expressions import quoted_column
from starsift.llm.ragged import RaggedArray, concat_ranges, lengths_to_offsets
from starsift.llm.texts import map_documents, text_function
from starsift.llm.tokenizer import Tokenizer
from starsift.operators.skew import get_shuffle_partitions
from starsift.shipping import ship_package

SEQUENCE_CAPACITY = 2048
PIECES_PER_SHARD = 20_000
# Each task keeps the length and placement of all its rows in memory, about 64 MB at this row count.
TASK_PIECES = 2_000_000


def split_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens, remainder first.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only the EOS token. Duplicate
    rows and rows with a null ID are processed normally. Other columns are ignored.
    """
    schema = "pieces array<struct<piece int, start long, length long, ids binary>>"
    split_udf = text_function(
        docs.sparkSession,
        partial(_encode_and_split, tokenizer, capacity, eos_id),
        schema,
    )
    return map_documents(docs, split_udf).select("doc_id", inline_outer("pieces"))


def pack_pieces(
    pieces_df: DataFrame,
    expected_rows: int,
    capacity: int = SEQUENCE_CAPACITY,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Rows are hash-partitioned into shards of about ``shard_pieces``, so all shards have a similar length distribution
    regardless of input order. ``expected_rows`` only sets the task count; the document count is a good enough estimate.
    Requires one shuffle. Length-only records sort first, so each task can plan placements and then stream the rows.

    Existing ``sequence_id`` and ``offset`` columns are replaced; others are preserved. Rows of equal length are
    interchangeable, and duplicates are placed separately. The job fails if a length is null or outside 1..``capacity``.
    """
    ship_package(pieces_df.sparkSession)
    pieces_df = pieces_df.drop("sequence_id", "offset")
    row_hash = xxhash64(
        *(
            quoted_column(name)
            for name, dtype in pieces_df.dtypes
            if "map<" not in dtype
        )
    )
    keyed_df = pieces_df.select(
        row_hash.alias("lot"), "length", struct("*").alias("row")
    )
    exploded_df = keyed_df.withColumn("row", explode(array(lit(None), "row")))

    num_tasks = min(
        expected_rows // shard_pieces + 1,
        get_shuffle_partitions(pieces_df.sparkSession),
    )
    num_tasks = max(num_tasks, expected_rows // TASK_PIECES + 1)
    partitioned_df = exploded_df.repartitionById(
        num_tasks, pmod("lot", lit(num_tasks)).cast("int")
    )
    partitioned_df = partitioned_df.sortWithinPartitions(
        isnotnull("row"), "lot", "length"
    )
    schema = (
        StructType([partitioned_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return partitioned_df.mapInArrow(
        partial(_assign_placements, capacity, shard_pieces), schema
    ).select("row.*", "sequence_id", "offset")


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences_df = (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", ids)
    )
    return sequences_df.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def pack_best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack lengths in descending order, placing each in the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = (
        0  # Bit n is set while some bin has space for exactly n more tokens.
    )
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


def improve_by_swaps(bins: Sequence[Sequence[int]], capacity: int) -> list[list[int]]:
    """Repack into at most as many bins, running swap passes until the lower bound is reached or no swap is found."""
    bins = [list(contents) for contents in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while (
        len(bins) > min_bins
        and _SwapPass(
            [contents for contents in bins if sum(contents) < capacity], capacity
        ).run()
    ):
        bins = [contents for contents in bins if contents]
    return bins


class _SwapPass:
    """One local search pass that visits underfull bins, fullest first, and swaps with emptier pending bins.

    The net transfer is always from an emptier bin to a fuller one, so every swap increases the sum of squared loads.
    """

    def __init__(self, bins: list[list[int]], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._offers: dict[int, dict[int, tuple[int, ...]]] = defaultdict(dict)
        self._offered = 0  # Bit n is set while some pending bin has a swappable subset of exactly n tokens.
        self._waiting: dict[int, list[int]] = {}
        self._queue: list[tuple[int, int]] = []
        for number in sorted(range(len(bins)), key=lambda number: -sum(bins[number])):
            self._enter(number)

    def run(self) -> bool:
        """Update the bins in place and return whether any swap was made."""
        swapped = False
        while self._queue:
            free_space, number = heapq.heappop(self._queue)
            if number in self._waiting and free_space == self._capacity - sum(
                self._bins[number]
            ):
                self._withdraw(number)
                while self._trade(self._bins[number]):
                    swapped = True
        return swapped

    def _trade(self, receiver: list[int]) -> bool:
        """Try to swap up to two documents for the pending subset that best fills ``receiver``."""
        free_space = self._capacity - sum(receiver)
        gain, outgoing = 0, ()
        for subset_sum, subset in (
            [(0, ()), *_index_subsets_by_sum(receiver).items()] if free_space else []
        ):
            best_incoming_sum = (
                self._offered & ((2 << (subset_sum + free_space)) - 1)
            ).bit_length() - 1
            if best_incoming_sum - subset_sum > gain:
                gain = best_incoming_sum - subset_sum
                outgoing = subset
        if not gain:
            return False
        number, incoming = next(reversed(self._offers[sum(outgoing) + gain].items()))
        donor = self._bins[number]
        self._withdraw(number)
        for source, target, subset in (
            (donor, receiver, incoming),
            (receiver, donor, outgoing),
        ):
            for length in subset:
                source.remove(length)
                target.append(length)
        if donor:
            self._enter(number)
        return True

    def _enter(self, number: int) -> None:
        subsets_by_sum = _index_subsets_by_sum(self._bins[number])
        for subset_sum, subset in subsets_by_sum.items():
            self._offers[subset_sum][number] = subset
            self._offered |= 1 << subset_sum
        self._waiting[number] = list(subsets_by_sum)
        heapq.heappush(self._queue, (self._capacity - sum(self._bins[number]), number))

    def _withdraw(self, number: int) -> None:
        for subset_sum in self._waiting.pop(number):
            del self._offers[subset_sum][number]
            if not self._offers[subset_sum]:
                self._offered ^= 1 << subset_sum


def _index_subsets_by_sum(contents: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each possible sum of one or two of a bin's lengths to a subset with that sum."""
    counts = Counter(contents)
    pairs = {
        a + b: (a, b)
        for a, b in combinations_with_replacement(counts, 2)
        if a != b or counts[a] > 1
    }
    return pairs | {length: (length,) for length in counts}


def _encode_and_split(
    tokenizer: Tokenizer, capacity: int, eos_id: int, texts: RaggedArray
) -> tuple[pa.Array]:
    encoded = tokenizer.encode(texts)
    ids = np.insert(encoded.values, encoded.offsets[1:], eos_id).astype("<u4")
    doc_lengths = encoded.lengths + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    columns = [
        piece_indices,
        starts,
        ends - starts,
        RaggedArray.of_lengths(ids, ends - starts).as_binary(),
    ]
    pieces = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
    return (
        pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(piece_counts), pa.int32()), pieces
        ),
    )


def _assign_placements(
    capacity: int, shard_pieces: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer the length-only records, plan placements at the first data row, then assign them in the same order."""
    length_batches, placements = [], None
    for batch in batches:
        length_batches.append(
            batch["length"][: batch["row"].null_count].fill_null(0).to_numpy().copy()
        )
        if len(rows := batch["row"].drop_null()):
            if placements is None:
                placements = _plan_placements(
                    np.concatenate(length_batches), capacity, shard_pieces
                )
            (sequence_ids, offsets), placements = (
                placements[:, : len(rows)],
                placements[:, len(rows) :],
            )
            yield pa.record_batch(
                {"row": rows, "sequence_id": sequence_ids, "offset": offsets}
            )


def _plan_placements(
    lengths: np.ndarray, capacity: int, shard_pieces: int
) -> np.ndarray:
    """Return the sequence ID and offset for each piece length in a partition."""
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    placements = np.empty((2, len(lengths)), np.int64)
    next_id = TaskContext.get().partitionId() << 32
    for shard in np.array_split(
        np.arange(len(lengths)), max(len(lengths) // shard_pieces, 1)
    ):
        bins = RaggedArray.of_rows(
            improve_by_swaps(
                pack_best_fit_decreasing(lengths[shard].tolist(), capacity), capacity
            )
        )
        bin_indices = bins.row_numbers()
        token_offsets = lengths_to_offsets(bins.values)
        shard_placements = np.stack(
            [
                next_id + bin_indices,
                token_offsets[:-1] - token_offsets[bins.offsets[bin_indices]],
            ]
        )
        placements[:, shard[np.argsort(lengths[shard], stable=True)]] = (
            shard_placements[:, np.argsort(bins.values, stable=True)]
        )
        next_id += len(bins)
    return placements
