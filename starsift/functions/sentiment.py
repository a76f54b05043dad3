"""Lexicon-based sentiment scoring, following Taboada et al., "Lexicon-Based Methods for Sentiment Analysis".

An opinion word contributes its polarity, scaled by an immediately preceding intensifier. A negator before
either of them halves the value and flips its sign. A text's score is the mean over its opinion words.
Punctuation counts as a token, so it ends the scope of both kinds of modifier.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, when

from starsift.functions.numbers import MILLION

TOKEN_PATTERN = r"[a-z]+(?:'[a-z]+)?|[.!?,;]"
NEGATORS = ("not", "no", "never")
NEGATING_SUFFIX = "n't"

# Sentiment labels, and the maximum absolute score that is classified as neutral.
LABELS = ("positive", "neutral", "negative")
NEUTRAL_BAND = 0.1

_LETTER, _STOP, _APOSTROPHE = 1, 2, 3
_BYTE_CLASSES = bytes(
    _LETTER * ("a" <= char <= "z")
    + _STOP * (char in ".!?,;")
    + _APOSTROPHE * (char == "'")
    for char in map(chr, range(256))
)


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase words and clause punctuation, preserving order."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def sentiment_label(score: Column) -> Column:
    """Classify a score as ``positive``, ``negative`` or, within the neutral band (inclusive), ``neutral``."""
    label = when(score > NEUTRAL_BAND, "positive").when(
        score < -NEUTRAL_BAND, "negative"
    )
    return label.otherwise("neutral")


def opinion_value_sql(
    polarity: str, intensity: str, prev_token: str, second_prev_token: str
) -> str:
    """Build SQL for an opinion word's value in millionths. ``intensity`` is the previous token's, or null."""
    strength = f"greatest(least(bigint({polarity}) * coalesce({intensity}, 100), 10000), -10000)"
    is_negated = f"{_is_negator(prev_token)} OR ({_is_negator(second_prev_token)} AND {intensity} IS NOT NULL)"
    return f"{strength} * IF({is_negated}, -50, 100)"


def mean_score_sql(total: str, opinion_count: str) -> str:
    """Build SQL for the mean score (-1 to 1) from a sum of opinion values; null if there are no opinion words."""
    return f"IF({opinion_count} > 0, ({total} div {opinion_count}) / {MILLION}, NULL)"


def _is_negator(token: str) -> str:
    suffix = NEGATING_SUFFIX.replace("'", "''")
    return f"({token} IN {NEGATORS} OR endswith({token}, '{suffix}'))"


class BatchScorer:
    """Vectorized equivalent of the SQL scoring expressions, for Arrow batches of lowercase text."""

    def __init__(self, polarities: Mapping[str, int], intensities: Mapping[str, int]):
        vocabulary = sorted({*polarities, *intensities, *NEGATORS})
        self._words = pa.array(vocabulary, pa.large_binary())
        # The last entry of each lookup table is for out-of-vocabulary tokens.
        vocabulary.append(None)
        self._is_opinion = np.array([word in polarities for word in vocabulary])
        self._is_intensifier = np.array([word in intensities for word in vocabulary])
        self._is_negator = np.array([word in NEGATORS for word in vocabulary])
        self._polarities = np.array(
            [polarities.get(word, 0) for word in vocabulary], np.int64
        )
        self._intensities = np.array(
            [intensities.get(word, 100) for word in vocabulary], np.int64
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the sentiment score of each text; null texts score 0."""
        batch_tokens, text_indices = _tokenize(texts)
        token_ids = (
            pc.index_in(batch_tokens, self._words)
            .fill_null(len(self._words))
            .to_numpy()
        )
        opinion_idx = np.flatnonzero(self._is_opinion[token_ids])

        def is_negator_at(positions: np.ndarray) -> np.ndarray:
            is_contraction = pc.ends_with(
                batch_tokens.take(positions), NEGATING_SUFFIX
            ).to_numpy(zero_copy_only=False)
            return is_contraction | self._is_negator[token_ids[positions]]

        prev_ids = token_ids[opinion_idx - 1]
        strength = np.clip(
            self._polarities[token_ids[opinion_idx]] * self._intensities[prev_ids],
            -10_000,
            10_000,
        )
        is_negated = is_negator_at(opinion_idx - 1) | (
            is_negator_at(np.maximum(opinion_idx - 2, 0))
            & self._is_intensifier[prev_ids]
        )
        totals = np.bincount(
            text_indices[opinion_idx],
            strength * np.where(is_negated, -50, 100),
            len(texts),
        ).astype(np.int64)
        opinion_counts = np.maximum(
            np.bincount(text_indices[opinion_idx], minlength=len(texts)), 1
        )
        return pa.array(np.sign(totals) * (np.abs(totals) // opinion_counts) / MILLION)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return :data:`TOKEN_PATTERN` matches and their text indices, prepending a period to each text as a separator."""
    texts = pc.binary_replace_slice(
        texts.cast(pa.large_binary()).fill_null(b""), 0, 0, "."
    )
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data_buffer = texts.buffers()[2][: offsets[-1]]
    byte_classes = np.frombuffer(
        data_buffer.to_pybytes().translate(_BYTE_CLASSES) + b"\0", np.uint8
    )

    # A token has at most one apostrophe, so keep every other apostrophe in a chain such as a'b'c'd.
    in_word = byte_classes == _LETTER
    apostrophes = np.flatnonzero(byte_classes == _APOSTROPHE)
    apostrophes = apostrophes[in_word[apostrophes - 1] & in_word[apostrophes + 1]]
    non_letter_ranks = np.searchsorted(np.flatnonzero(~in_word), apostrophes)
    indices = np.arange(len(apostrophes))
    chain_starts = np.maximum.accumulate(
        np.where(np.diff(non_letter_ranks, prepend=-1) > 1, indices, 0)
    )
    in_word[apostrophes[(indices - chain_starts) % 2 == 0]] = True

    is_punctuation = byte_classes == _STOP
    boundaries = np.flatnonzero(
        np.diff(in_word, prepend=False) | is_punctuation | np.roll(is_punctuation, 1)
    )
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), data_buffer],
    )
    token_indices = np.flatnonzero((in_word | is_punctuation)[boundaries])
    tokens_per_text = np.diff(np.searchsorted(boundaries[token_indices], offsets))
    return segments.take(token_indices), np.repeat(
        np.arange(len(texts)), tokens_per_text
    )
