"""Word shingles as sets of 64-bit hashes, and MinHash signatures of those sets."""

import numpy as np

from starsift.llm.ragged import RaggedArray, concat_ranges, splitmix64
from starsift.llm.texts import lower_ascii, split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle; a text with no words yields none.
    """
    words = split_words(lower_ascii(texts)).hashes()
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    words = RaggedArray.of_lengths(padded, words.lengths + padding)

    hashes = words.values.copy()
    for shift in range(1, width):
        hashes[:-shift] = hashes[:-shift] * _MULTIPLIER + words.values[shift:]
    starts = words.offsets[:-1]
    counts = np.maximum(words.lengths - width + 1, 0)
    shingles = RaggedArray.of_lengths(
        splitmix64(hashes[concat_ranges(starts, starts + counts)]), counts
    )
    for start, end in zip(shingles.offsets.tolist(), shingles.offsets[1:].tolist()):
        shingles.values[start:end].sort()
    return shingles.where(
        shingles.firsts() | (shingles.values != np.roll(shingles.values, 1))
    )


def compute_minhash_bands(
    sets: RaggedArray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return MinHash LSH band hashes, indexed ``[set, band]``.

    Two sets collide in a band with probability ``jaccard_similarity ** rows_per_band``.
    """
    # The hashes are already well mixed, so multiplying by an odd number is a sufficient permutation.
    keys = (sets.values >> 32).astype(np.uint32)
    multipliers = (
        splitmix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    permuted = RaggedArray(np.empty_like(keys), sets.offsets)
    band_hashes = np.tile(
        splitmix64(np.arange(num_bands, dtype=np.uint64)), (len(sets), 1)
    )
    for i, multiplier in enumerate(multipliers):
        np.multiply(keys, multiplier, out=permuted.values)
        band_hashes[:, i % num_bands] = splitmix64(
            band_hashes[:, i % num_bands] + permuted.reduce(np.minimum)
        )
    return band_hashes


def compute_parity_bitmaps(sets: RaggedArray, words: int) -> np.ndarray:
    """Return XOR bitmaps of 64-bit words, indexed ``[set, word]`` (Sandes, Teodoro and Melo, 2020).

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference.
    """
    bitmaps = np.zeros(len(sets) * words, np.uint64)
    word_indices = ((sets.values >> 6) % words).astype(np.int64)
    np.bitwise_xor.at(
        bitmaps,
        sets.row_numbers() * words + word_indices,
        np.uint64(1) << (sets.values & 63),
    )
    return bitmaps.reshape(-1, words)
