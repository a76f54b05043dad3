"""Exact token counts for every prefix of a text, computed by dynamic programming in :mod:`starsift.llm.merges`.

Counts are not monotonic: one more letter can complete a word and lower the count. The prefix table reduces counting
the tokens in the first n characters, or finding the longest prefix within a token budget, to a lookup.
"""

from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)

from starsift.llm.ragged import MemoizedFunction, RaggedArray, lengths_to_offsets
from starsift.llm.texts import is_code_point_start, map_documents, text_function
from starsift.llm.tokenizer import Tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Count the tokens of each text using a byte-level BPE vocabulary, without shuffling a large corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``fitting_chars``: for each of the ``budgets``, the length in
    code points of the longest prefix with at most that many tokens. ``keep_table`` adds ``prefix_tokens``, whose
    entry ``n`` is the count for the first ``n`` code points; store it for later use with :func:`tokens_in_prefix`
    and :func:`longest_prefix`.

    Each input row produces one output row, including duplicates and rows with a null id. A null text is treated
    as empty and has no tokens. A special token's string counts as one token. Other columns are ignored.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("A token budget cannot be negative")
    fields = (
        "n_bytes long, n_tokens long, fitting_chars array<long>"
        + ", prefix_tokens array<int>" * keep_table
    )
    batch_fn = partial(_count_batch_tokens, PrefixCounter(tokenizer), tuple(budgets))
    return map_documents(docs, text_function(docs.sparkSession, batch_fn, fields))


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column) -> Column:
    """Return the token count of the first ``num_chars`` code points, or of the whole text if it is shorter."""
    return get(
        prefix_tokens,
        greatest(least(num_chars, size(prefix_tokens) - 1), lit(0)).cast("int"),
    )


def longest_prefix(prefix_tokens: Column, budget: Column) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens; null for a negative budget."""
    return array_max(
        transform(prefix_tokens, lambda count, length: when(count <= budget, length))
    )


class PrefixCounter:
    """Builds prefix token count tables. Segments are independent, so each distinct segment is processed once."""

    def __init__(self, tokenizer: Tokenizer):
        if not (tokenizer.wordwise and tokenizer.keeps_bytes):
            raise ValueError("Prefix counts need a plain byte-level BPE vocabulary")
        self._tokenizer = tokenizer

    def tables(self, texts: RaggedArray) -> RaggedArray:
        """Return the token counts of each text's first 0, 1, 2, ... code points."""
        segments, text_offsets = self._tokenizer.segments(texts)
        deltas = self._remembered_steps(segments).joined(text_offsets)
        # Prepend a delta to each text that resets the cumulative sum to zero.
        resets = np.concatenate([[0], -deltas.reduce(np.add)])[:-1]
        counts = np.insert(deltas.values, deltas.offsets[:-1], resets)
        return RaggedArray.of_lengths(np.cumsum(counts, out=counts), deltas.lengths + 1)

    @cached_property
    def _remembered_steps(self) -> MemoizedFunction:
        return MemoizedFunction(self._steps)

    def _steps(self, segments: RaggedArray) -> RaggedArray:
        """Return the token count delta for each code point.

        Some prefixes pre-tokenize differently from the full text: those that end inside a special token's string or
        a contraction such as ``'re``, or after the last of several spaces. Their last two words are re-tokenized.
        """
        batch, table = self._tokenizer.solve(segments)
        token_offsets = lengths_to_offsets(table.totals())
        cumulative = table.counts + np.repeat(token_offsets[:-1], batch.words.lengths)

        ends = batch.unsettled
        first_words = batch.by_text[np.searchsorted(segments.offsets, ends) - 1]
        restarts = np.maximum(
            np.searchsorted(batch.words.offsets, ends) - 2, first_words
        )
        tails, tail_table = self._tokenizer.solve(
            RaggedArray.of_slices(segments.values, batch.words.offsets[restarts], ends)
        )
        cumulative[ends - 1] = token_offsets[restarts] + np.diff(
            lengths_to_offsets(tail_table.totals())[tails.by_text]
        )

        counts_by_char = RaggedArray(cumulative, segments.offsets).where(
            np.roll(is_code_point_start(segments.values), -1)
        )
        return RaggedArray(
            np.diff(counts_by_char.values, prepend=0).astype(np.int32),
            counts_by_char.offsets,
        )


def _count_batch_tokens(
    counter: PrefixCounter, budgets: Sequence[int], texts: RaggedArray
) -> tuple:
    tables = counter.tables(texts)
    first_indices = tables.offsets[:-1]
    last_indices = tables.offsets[1:] - 1
    prefix_lengths = np.empty((len(texts), len(budgets)), np.int64)
    for i, budget in enumerate(budgets):
        within_budget = np.flatnonzero(tables.values <= budget)
        prefix_lengths[:, i] = (
            within_budget[np.searchsorted(within_budget, last_indices, "right") - 1]
            - first_indices
        )
    return (
        texts.lengths,
        tables.values[last_indices],
        prefix_lengths.tolist(),
        tables.as_lists(),
    )
