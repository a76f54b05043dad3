"""Detect licence names and notices, including notices that were edited, reflowed or commented out.

All templates are indexed in one suffix automaton. A single pass over a text finds the longest template match ending
at each word. Long matches that occur in the same order in both the text and a template are chained, and chains that
meet the template coverage threshold are reported.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.license_texts import TEMPLATES
from starsift.llm.ragged import RaggedArray
from starsift.llm.suffix_automaton import SuffixAutomaton
from starsift.llm.texts import (
    Words,
    lower_ascii,
    map_documents,
    split_words,
    text_function,
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_RESULT_SCHEMA = "n_words long, spans array<struct<start long, end long, template int, label string, coverage double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_match: int = 5,
    max_gap: int = 25,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` of each text that match a (label, text) pair in ``templates``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each span has zero-based word
    offsets ``start`` and ``end`` (exclusive), the ``template`` index, its ``label``, and the template ``coverage``.
    Every exact match of a full template is reported. A chain of matches, each at least ``min_match`` words long and
    at most ``max_gap`` words apart, is reported if it covers at least ``min_coverage`` of the template, unless chains
    with more matched words overlap most of it. Tied chains are all kept.

    Returns one row per input row, including duplicates and null ids, without a shuffle. Null or empty texts have no
    words and no spans. Other columns are ignored.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)
    return map_documents(
        docs,
        text_function(docs.sparkSession, scanner, _RESULT_SCHEMA, batch_bytes=1 << 20),
    )


class _MatchChain(NamedTuple):
    covered: int
    start: int
    end: int
    template: int
    template_end: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._labels = [label for label, _ in templates]
        words = _words(
            RaggedArray.of_binary(
                pa.array([text for _, text in templates], pa.string())
            )
        )
        self._vocabulary, tokens = words.spellings.distinct()
        self._sizes = np.diff(words.by_text).tolist()
        self._automaton = SuffixAutomaton(
            RaggedArray(tokens, words.by_text).as_lists().to_pylist()
        )

    def __call__(self, texts: RaggedArray) -> tuple[np.ndarray, list]:
        words = _words(texts)
        tokens = RaggedArray(words.spellings.places_in(self._vocabulary), words.by_text)
        states, lengths = self._automaton.matching_statistics(tokens)
        text_indices = tokens.row_numbers()
        text_offsets = tokens.offsets.tolist()

        spans = [set() for _ in range(len(texts))]
        for pos, template in self._automaton.whole_sequences(states, lengths):
            start = pos - text_offsets[text_indices[pos]]
            size = self._sizes[template]
            spans[text_indices[pos]].add(
                _MatchChain(size, start, start + size, template, size)
            )

        matches = defaultdict(list)
        is_maximal = np.diff(lengths, append=0) <= 0
        for pos in np.flatnonzero(is_maximal & (lengths >= self._min_match)).tolist():
            end, length = pos + 1 - text_offsets[text_indices[pos]], int(lengths[pos])
            locations = self._automaton.ends[states[pos]]
            matches[text_indices[pos]] += [
                _MatchChain(length, end - length, end, *location)
                for location in locations
            ]
        for text_idx, text_matches in matches.items():
            spans[text_idx].update(
                _suppress_overlapping_chains(self._chains(text_matches))
            )
        return tokens.lengths, [
            sorted(map(self._span, text_matches)) for text_matches in spans
        ]

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain per template and start, filtered by coverage. ``matches`` must be sorted by end."""
        active: dict[int, list[_MatchChain]] = defaultdict(list)
        best: dict[tuple[int, int], _MatchChain] = {}
        for match in matches:
            predecessors = [
                chain
                for chain in active[match.template]
                if match.start - chain.end <= self._max_gap
            ]
            longest = max([match, *self._continued(predecessors, match)])
            active[match.template] = [*predecessors, longest]
            key = (match.template, longest.start)
            best[key] = max(longest, best.get(key, longest))
        return [
            chain
            for chain in best.values()
            if chain.covered >= self._min_coverage * self._sizes[chain.template]
        ]

    def _continued(
        self, chains: list[_MatchChain], match: _MatchChain
    ) -> Iterator[_MatchChain]:
        for chain in chains:
            template_delta = match.template_end - chain.template_end
            if 0 < template_delta <= match.covered + self._max_gap:
                new_words = min(match.covered, template_delta, match.end - chain.end)
                yield match._replace(
                    covered=chain.covered + new_words, start=chain.start
                )

    def _span(self, chain: _MatchChain) -> tuple:
        coverage = chain.covered / self._sizes[chain.template]
        return (
            chain.start,
            chain.end,
            chain.template,
            self._labels[chain.template],
            coverage,
        )


def _suppress_overlapping_chains(chains: list[_MatchChain]) -> list[_MatchChain]:
    """Drop chains mostly overlapped by chains with more matched words, as happens with closely related licences."""
    max_covered = np.zeros(max((chain.end for chain in chains), default=0), np.int32)
    for chain in sorted(chains):
        max_covered[chain.start : chain.end] = chain.covered
    return [
        chain
        for chain in chains
        if np.mean(max_covered[chain.start : chain.end] > chain.covered) <= 0.5
    ]


def _words(texts: RaggedArray) -> Words:
    return split_words(lower_ascii(texts), _SEPARATORS)
