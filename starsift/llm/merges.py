"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

Removing the last token of an encoding gives the encoding of the remaining prefix. Storing only the last token of each
prefix therefore determines the encodings of all prefixes, and ``count[i] = count[i - len(last[i])] + 1``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from starsift.llm.ragged import RaggedArray

# Encoding is vectorized across words, one symbol per step. Longer words are rare and run separately to limit the steps.
_LONG_WORD_LENGTH = 48
_PAIR_CACHE_SIZE = 300_000


class PrefixTable(NamedTuple):
    """The last token and token count for every prefix of every word. ``offsets`` delimits the words."""

    last: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the token count of each full word."""
        return self.counts[self.offsets[1:] - 1]


class MergeRules:
    """BPE merge rules in rank order. Each merged token must come from exactly one merge of previously created tokens."""

    def __init__(self, ids: Mapping[str, int], rules: Sequence[Sequence[str]]):
        self._span = max(ids.values()) + 1
        self._lengths, self._ranks, self._right_parts = (
            [1] * self._span,
            [-1] * self._span,
            [-1] * self._span,
        )
        self._merged: dict[int, int] = {}
        self._grown: dict[int, int] = {}
        for rank, (left, right) in enumerate(rules):
            token = ids[left + right]
            left = ids[left]
            right = ids[right]
            self._merged[left * self._span + right] = token
            self._lengths[token] = self._lengths[left] + self._lengths[right]
            self._ranks[token], self._right_parts[token] = rank, right
        self._length_array = np.array(self._lengths)

    @staticmethod
    def are_ordered(rules: Sequence[Sequence[str]]) -> bool:
        """Check that each rule creates a unique token from earlier tokens, as rules from BPE training do."""
        token_ranks = {left + right: rank for rank, (left, right) in enumerate(rules)}
        in_order = all(
            token_ranks.get(part, -1) < rank
            for rank, parts in enumerate(rules)
            for part in parts
        )
        return in_order and len(token_ranks) == len(rules)

    def table(self, words: RaggedArray) -> PrefixTable:
        """Build the prefix table for words given as non-empty rows of symbol ids."""
        last = words.values.astype(np.int64)
        counts = np.ones(len(words.values), np.int32)
        starts = words.offsets[:-1]
        lengths = words.lengths
        for start, length in zip(
            starts[lengths > _LONG_WORD_LENGTH], lengths[lengths > _LONG_WORD_LENGTH]
        ):
            word_slice = slice(start, start + length)
            last[word_slice], counts[word_slice] = self._solve_alone(
                last[word_slice].tolist()
            )

        for depth in range(1, _LONG_WORD_LENGTH):
            is_active = (lengths > depth) & (lengths <= _LONG_WORD_LENGTH)
            starts = starts[is_active]
            lengths = lengths[is_active]
            ends = starts + depth
            prev_ends = ends - 1
            while len(ends):
                counts[ends] = counts[prev_ends] + 1
                codes, pairs = pd.factorize(last[prev_ends] * self._span + last[ends])
                merged = np.array(
                    [
                        self._grown.get(pair) or self._grow(pair)
                        for pair in pairs.tolist()
                    ]
                )[codes]
                ends = ends[merged >= 0]
                merged = merged[merged >= 0]
                last[ends], counts[ends] = merged, 1
                sizes = self._length_array[merged]
                ends, prev_ends = ends[sizes <= depth], (ends - sizes)[sizes <= depth]
        return PrefixTable(last, counts, words.offsets)

    def tokens(self, table: PrefixTable) -> RaggedArray:
        """Recover each word's token ids by backtracking through the prefix table."""
        totals = table.totals()
        ids = RaggedArray.of_lengths(np.empty(totals.sum(), np.int32), totals)
        is_long = totals > _LONG_WORD_LENGTH
        for word_idx in np.flatnonzero(is_long).tolist():
            last = table.last[table.offsets[word_idx] : table.offsets[word_idx + 1]]
            ids.values[ids.offsets[word_idx] : ids.offsets[word_idx + 1]] = last[
                self._token_ends(last)
            ]

        positions = table.offsets[1:][~is_long] - 1
        output_indices = ids.offsets[1:][~is_long] - 1
        while len(positions):
            ids.values[output_indices] = table.last[positions]
            has_more = table.counts[positions] > 1
            positions = positions[has_more]
            output_indices = output_indices[has_more] - 1
            positions = positions - self._length_array[table.last[positions]]
        return ids

    def _token_ends(self, last: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a token ends in the full encoding of a single word."""
        sizes = self._length_array[last].tolist()
        is_token_end = bytearray(len(last))
        pos = len(last) - 1
        while pos >= 0:
            is_token_end[pos] = True
            pos -= sizes[pos]
        return np.frombuffer(is_token_end, bool)

    def _solve_alone(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        last, counts = [], []
        for end, token in enumerate(symbols):
            prev_end = end - 1
            while prev_end >= 0:
                pair = last[prev_end] * self._span + token
                if (merged := self._grown.get(pair) or self._grow(pair)) < 0:
                    break
                token = merged
                prev_end = end - self._lengths[merged]
            last.append(token)
            counts.append(counts[prev_end] + 1 if prev_end >= 0 else 1)
        return last, counts

    def _grow(self, pair: int) -> int:
        """Return the token that a final token merges into, given the preceding prefix's last token, or -1 if none.

        As BPE builds the preceding token, the prefix ends in successively longer right subtokens of it. The final
        token merges with the shortest such subtoken whose merge ranks before that subtoken's own merge to the left.
        """
        subtoken, token = divmod(pair, self._span)
        result, left_merge_rank = -1, self._span
        while subtoken >= 0:
            merged = self._merged.get(subtoken * self._span + token)
            if merged is not None and self._ranks[merged] < left_merge_rank:
                result = merged
            subtoken, left_merge_rank = (
                self._right_parts[subtoken],
                self._ranks[subtoken],
            )
        if len(self._grown) >= _PAIR_CACHE_SIZE:
            self._grown.clear()
        self._grown[pair] = result
        return result
