"""Language-agnostic document features that distinguish prose from menus, all-caps text, symbol noise and repetition."""

import string

import numpy as np

from starsift.llm.ragged import RaggedArray
from starsift.llm.texts import WHITESPACE, Words, split_words, translate_bytes

STATISTICS = (
    *("log_characters", "log_word_length", "log_words_per_line"),
    *("capitals", "digits", "sentence_marks", "symbols", "spaces"),
    *(
        "short_words",
        "stuttered_words",
        "different_words",
        "commonest_word",
        "repeated_lines",
    ),
)

# Non-ASCII characters count as lowercase letters. Their UTF-8 continuation bytes (the last class) are ignored.
_CHAR_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:?'\"",
    bytes(
        byte
        for byte in range(128)
        if not chr(byte).isalnum() and byte not in WHITESPACE
    ),
    WHITESPACE,
    string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    bytes(range(0x80, 0xC0)),
]
_BYTE_TO_CLASS = bytes(
    next(n for n, members in enumerate(_CHAR_CLASSES) if byte in members)
    for byte in range(256)
)
_SHORT_WORD_LENGTH = 3


def measure(texts: RaggedArray) -> np.ndarray:
    """Return a feature matrix indexed ``[text, statistic]``, with all zeros for an empty text.

    Proportions are square-root transformed to spread out small values.
    """
    classes = translate_bytes(texts, _BYTE_TO_CLASS).values
    class_counts = [
        _count_per_text(classes == class_id, texts.offsets)
        for class_id in range(len(_CHAR_CLASSES) - 1)
    ]
    char_count = sum(class_counts)

    words = split_words(texts)
    lines = split_words(texts, b"\n")
    word_count = np.diff(words.by_text)
    line_count = np.diff(lines.by_text)
    short_word_count = _count_per_text(
        words.spellings.lengths <= _SHORT_WORD_LENGTH, words.by_text
    )
    _, distinct_line_count, _ = _compute_repetition_stats(lines)

    sizes = [
        char_count,
        _safe_ratio(char_count - class_counts[4], word_count),
        _safe_ratio(word_count, line_count),
    ]
    proportions = [
        *(_safe_ratio(count, char_count) for count in class_counts[:5]),
        *(
            _safe_ratio(count, word_count)
            for count in (short_word_count, *_compute_repetition_stats(words))
        ),
        _safe_ratio(line_count - distinct_line_count, line_count),
    ]
    return np.concatenate([np.log1p(sizes), np.sqrt(proportions)]).T.astype(
        np.float32, order="C"
    )


def _compute_repetition_stats(
    units: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the consecutive repeat count, distinct count and maximum frequency of each text's words or lines."""
    codes = RaggedArray(units.spellings.distinct()[1], units.by_text)
    consecutive_repeats = _count_per_text(
        (codes.values == np.roll(codes.values, 1)) & ~codes.firsts(), codes.offsets
    )
    pairs, counts = np.unique(
        codes.row_numbers() << 32 | codes.values, return_counts=True
    )
    counts = RaggedArray(
        counts, np.searchsorted(pairs >> 32, np.arange(len(codes) + 1))
    )
    return consecutive_repeats, counts.lengths, counts.reduce(np.maximum)


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return RaggedArray(mask, offsets).reduce(np.add, np.int32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
