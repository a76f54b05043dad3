"""Vectorized implementations of the two common BPE pre-tokenization rules."""

from typing import NamedTuple

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from starsift.llm.ragged import RaggedArray
from starsift.llm.texts import code_points, is_code_point_start

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_char_class_cache = np.full(0x110000, _UNSEEN, np.uint8)


class PreTokenizedBatch(NamedTuple):
    """Words, each text's word offsets, and the byte offsets in the batch where truncation would change the split."""

    words: RaggedArray
    by_text: np.ndarray
    unsettled: np.ndarray


def pre_tokenize(
    texts: RaggedArray, is_atomic: np.ndarray, keep_spaces: bool
) -> PreTokenizedBatch:
    """Split texts into contractions and runs of letters, numbers or symbols. Texts flagged ``is_atomic`` are not split.

    With ``keep_spaces``, whitespace runs also form words, but the last character before a word is split off or, if
    it is a space, prefixed to that word. Otherwise, whitespace is dropped and each digit is a separate word.
    """
    chars = code_points(texts)
    codes = chars.values
    classes = _classify_chars(chars.values)
    is_first = chars.firsts()
    in_atomic_text = np.repeat(is_atomic, chars.lengths)
    is_last = np.roll(is_first, -1)
    is_unstable = in_atomic_text & ~is_last

    starts = is_first | (classes != np.roll(classes, 1))
    if keep_spaces:
        is_last_space = (
            (classes == _SPACE) & (np.roll(classes, -1) != _SPACE) & ~is_last
        )
        is_unstable |= is_last_space & ~starts
        starts = (starts | is_last_space) & ~np.roll(
            is_last_space & (codes == ord(" ")), 1
        )
    else:
        starts |= classes == _NUMBER

    apostrophes = np.flatnonzero(starts & (codes == ord("'")))
    for suffix in _CONTRACTIONS if len(apostrophes) else ():
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_last[matches + offset - 1]]
            matches = matches[codes[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[(matches + len(suffix) + 1) % len(codes)] = True
        is_unstable[matches + 1] |= len(suffix) > 1

    starts = np.flatnonzero(is_first | (starts & ~in_atomic_text))
    byte_offsets = np.append(
        np.flatnonzero(is_code_point_start(texts.values)), len(texts.values)
    )
    words = RaggedArray(texts.values, byte_offsets[np.append(starts, len(codes))])
    if not keep_spaces:
        non_space_indices = np.flatnonzero(classes[starts] != _SPACE)
        words = words.take(non_space_indices)
        starts = starts[non_space_indices]
    return PreTokenizedBatch(
        words,
        np.searchsorted(starts, chars.offsets),
        byte_offsets[np.flatnonzero(is_unstable) + 1],
    )


def _classify_chars(codes: np.ndarray) -> np.ndarray:
    """Classify code points using ``tokenizers``, whose Unicode version may differ from Python's."""
    if len(uncached := np.unique(codes[_char_class_cache[codes] == _UNSEEN])):
        _char_class_cache[uncached] = _OTHER
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
                "".join(map(chr, uncached))
            )
            _char_class_cache[[ord(char) for char, _ in matches]] = char_class
    return _char_class_cache[codes]
