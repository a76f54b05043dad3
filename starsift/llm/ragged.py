"""Variable-length rows stored in flat arrays, so a task can process millions of words without a Python loop."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class RaggedArray:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Texts are rows of UTF-8 bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Self:
        """Build from flat values and row lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, rows: Iterable[Sequence[int]]) -> Self:
        """Build from Python sequences of integers, stored as int32."""
        values, lengths = [], []
        for row in rows:
            values += row
            lengths.append(len(row))
        return cls.of_lengths(np.array(values, np.int32), lengths)

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Self:
        """Build from the rows of a 2D array."""
        return cls.of_lengths(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    @classmethod
    def of_binary(cls, rows: pa.Array, dtype: np.dtype = np.uint8) -> Self:
        """Build from an Arrow string or binary array, viewing its bytes as ``dtype``. Nulls become empty rows."""
        rows = rows.cast(pa.large_binary()).fill_null(b"")
        if not len(rows):
            return cls.of_lengths(np.empty(0, dtype), [])
        _, offsets, data_buffer = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_slices(
        cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Self:
        """Build from the slices ``values[start:end]``, which may overlap."""
        return cls.of_lengths(values[concat_ranges(starts, ends)], ends - starts)

    @classmethod
    def stacked(cls, *arrays: Self) -> Self:
        """Concatenate the rows of the given arrays in order."""
        return cls.of_lengths(
            np.concatenate([a.values for a in arrays]),
            np.concatenate([a.lengths for a in arrays]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def firsts(self) -> np.ndarray:
        """Return a boolean mask selecting the first value of each row."""
        mask = np.zeros(len(self.values) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]

    def reduce(self, ufunc: np.ufunc, dtype: np.dtype | None = None) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning zero for empty rows."""
        nonempty_rows = np.flatnonzero(self.lengths)
        result = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        result[nonempty_rows] = ufunc.reduceat(
            self.values, self.offsets[nonempty_rows], dtype=result.dtype
        )
        return result

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        return RaggedArray(
            self.values[mask],
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
        )

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        return self.of_binary(self.as_binary().take(indices), self.values.dtype)

    def joined(self, boundaries: np.ndarray) -> Self:
        """Merge adjacent rows: output row ``i`` concatenates rows ``boundaries[i]:boundaries[i + 1]``."""
        return RaggedArray(self.values, self.offsets[boundaries])

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the unique rows and each original row's index into them."""
        encoded = self.as_binary().dictionary_encode()
        return (
            self.of_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def places_in(self, other: Self) -> np.ndarray:
        """Return the index of each row in ``other``, or -1 if there is no match."""
        return pc.index_in(self.as_binary(), other.as_binary()).fill_null(-1).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each row."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.as_bytes()), np.uint64, len(self)
        )

    def as_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array without copying the values."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def as_strings(self) -> pa.Array:
        """Return UTF-8 rows as an Arrow string array."""
        return self.as_binary().cast(pa.large_string())

    def as_lists(self) -> pa.Array:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_bytes(self) -> list[bytes]:
        """Return the rows as Python ``bytes`` objects."""
        return self.as_binary().to_numpy(zero_copy_only=False).tolist()

    def as_texts(self) -> list[str]:
        """Decode UTF-8 rows to Python strings."""
        return self.as_strings().to_numpy(zero_copy_only=False).tolist()


class MemoizedFunction:
    """Memoize a function from texts to rows, caching results for the most recent ``capacity`` bytes of input."""

    def __init__(
        self, compute: Callable[[RaggedArray], RaggedArray], capacity: int = 2 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._texts = RaggedArray.of_lengths(np.empty(0, np.uint8), [])
        self._results = compute(self._texts)

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        unique_texts, inverse_indices = texts.distinct()
        batch_indices = self._texts.places_in(unique_texts)
        result_indices = np.full(len(unique_texts), -1)
        result_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(result_indices < 0)
        result_indices[cache_misses] = len(self._texts) + np.arange(len(cache_misses))
        results = RaggedArray.stacked(
            self._results, self._compute(unique_texts.take(cache_misses))
        )

        retained = np.flatnonzero(batch_indices < 0)
        retained = retained[
            np.cumsum(self._texts.lengths[retained])
            <= self._capacity - len(unique_texts.values)
        ]
        self._texts = RaggedArray.stacked(unique_texts, self._texts.take(retained))
        self._results = results.take(np.concatenate([result_indices, retained]))
        return self._results.take(inverse_indices)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
