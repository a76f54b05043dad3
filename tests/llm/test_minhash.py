"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import minhash
from starsift.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starsift.llm.ragged import RaggedArray
from starsift.llm.shingles import (
    compute_minhash_bands,
    compute_parity_bitmaps,
    compute_shingle_sets,
)
from starsift.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    reference_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import values


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] += str(rng.randrange(10**6))
    return edited


@pytest.fixture(scope="module")
def corpus():
    """Build a large cluster with outliers, a transitive chain, texts sharing boilerplate, and pairs at the threshold."""
    rng = Random(1)
    base = words(rng, 120)
    boilerplate = words(rng, 16)
    chain_words = words(rng, 400)
    texts = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(200)]
    texts += [apply_random_edits(rng, texts[n], 1) for n in range(40)]
    texts += [chain_words[start : start + 80] for start in range(0, 320, 8)]
    texts += [boilerplate + words(rng, rng.randint(1, 8)) for _ in range(150)]
    for longer in (words(rng, 44) for _ in range(30)):
        texts += [longer, longer[: rng.choice([33, 34])]]
    texts = [" ".join(text) for text in texts] + [
        "One  Two\tthree",
        "one two THREE\n",
        "one two",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("small_bucket", [1, 8, 1_000])
def test_groups_match_brute_force(spark, corpus, small_bucket):
    groups_df = find_near_duplicate_groups(
        numbered(spark, corpus), SimilarityConfig(small_bucket=small_bucket)
    )
    assert values(groups_df) == brute_force(corpus)


def test_deduplication_matches_brute_force_above_broadcast_threshold(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(numbered(spark, corpus))
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (n, corpus[n]) for n, _, _, is_kept in brute_force(corpus) if is_kept
    ]


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = Random(2)
    candidate_counts = []
    original_verify = minhash._verified
    base = words(rng, 150)
    boilerplate = words(rng, 40)
    texts = [apply_random_edits(rng, base, n % 3) for n in range(1_500)] + [
        boilerplate + words(rng, 10) for _ in range(1_500)
    ]

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(minhash, "_verified", count_and_verify)
    groups_df = find_near_duplicate_groups(numbered(spark, map(" ".join, texts)))
    assert values(groups_df, "component_id") == [0] * 1_500 + list(range(1_500, 3_000))
    assert sum(candidate_counts) < 10 * len(texts)


def test_half_key_collision_rate_matches_theory():
    rng, config = Random(3), SimilarityConfig()
    texts = [
        " ".join(text[:end])
        for text in (words(rng, 44) for _ in range(2_000))
        for end in (44, 34)
    ]
    half_keys = compute_minhash_bands(
        compute_shingle_sets(RaggedArray.of_binary(pa.array(texts)), 5),
        2 * config.halves,
        config.rows,
    )
    collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    probability = 0.75**config.rows
    assert collisions.mean() == pytest.approx(
        half_keys.shape[1] * probability, rel=0.02
    )
    assert np.var(collisions) == pytest.approx(
        half_keys.shape[1] * probability * (1 - probability), rel=0.15
    )
    assert config.miss_chance() < 4e-5


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(corpus):
    bitmaps = compute_parity_bitmaps(
        compute_shingle_sets(RaggedArray.of_binary(pa.array(corpus[:100])), 5), words=4
    )
    for (a, x), (b, y) in combinations(zip(bitmaps, map(shingles, corpus)), 2):
        assert len(x ^ y) - int(np.bitwise_count(a ^ b).sum()) in range(
            0, len(x ^ y) + 1, 2
        )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A B"),
        (7, "c d"),
        (9, "c d"),
        (None, "a b"),
        (None, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert values(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True)] * 2,
        (3, 3, True),
        *[(5, 5, True)] * 2,
        *[(7, 5, False)] * 2,
        (9, 5, False),
    ]
    assert values(drop_near_duplicates(docs_df)) == values(
        docs_df.where("doc_id IS NULL OR doc_id < 7")
    )
