"""Test embedding deduplication against brute-force cosine similarity in double precision."""

from collections import Counter

import numpy as np
import pytest

from starsift.llm.embedding_dedup import QuantisedVectors, embedding_groups
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import values


def normalize_vectors(vectors):
    vectors = np.asarray(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("length", [1, 3, 64, 1_500])
def test_similarity_bounds_never_misclassify_pairs(length):
    rng = np.random.default_rng(length)
    vectors = normalize_vectors(
        rng.standard_t(2, length)
        + rng.standard_t(2, (300, length)) * rng.random((300, 1))
    )
    similarities = vectors @ vectors.T
    quantised = QuantisedVectors.of(vectors)
    for threshold in (0.0, 0.93, np.median(similarities)):
        left_idx, right_idx, is_certain = quantised.possible_pairs(quantised, threshold)
        assert (similarities[left_idx, right_idx] >= threshold).sum() == (
            similarities >= threshold
        ).sum()
        assert (similarities[left_idx, right_idx][is_certain] >= threshold).all()


def test_similarity_bounds_prune_unrelated_vectors():
    quantised = QuantisedVectors.of(
        normalize_vectors(np.random.default_rng(0).normal(size=(500, 64)))
    )
    left_idx, right_idx, is_certain = quantised.possible_pairs(quantised, 0.93)
    assert (left_idx == right_idx).all() and is_certain.all()


@pytest.mark.parametrize("tile_rows", [40, 1_000])
def test_groups_match_reference_with_near_threshold_pairs_and_many_duplicates(
    spark, tile_rows
):
    rng = np.random.default_rng(1)
    centroids = normalize_vectors(rng.normal(size=(4, 16)))
    vectors = (
        centroids[rng.integers(4, size=600)] + rng.normal(0, 0.085, (600, 16))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    labels = rng.integers(2, size=600)

    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(600, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(600), np.argwhere(np.triu(adjacency)).tolist()
    )
    embeddings_df = spark.createDataFrame(
        table("embeddings", zip(range(600), vectors, labels))
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]
    assert values(embedding_groups(embeddings_df, tile_rows=tile_rows)) == expected


def test_invalid_rows_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    unmatched_rows = [
        (n, vector, 0) for n, vector in enumerate(invalid_vectors * 2, 10)
    ]
    unmatched_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (None, [1.0, 0.0], 0),
        (32, [1.0, 0.0, 0.0], 0),
    ]
    matched_rows = [
        (2, [3e38, 0.0], 0),
        (1, [1e-44, 0.0], 0),
        (3, [1.0, 0.0], 0),
        (3, [1.0, 0.0], 0),
        (4, [1.0, -0.0], 0),
    ]

    result_df = embedding_groups(
        with_conflicting_columns(
            spark.createDataFrame(table("embeddings", unmatched_rows + matched_rows))
        )
    )

    expected = [(n, 0, n, True) for n, _, _ in unmatched_rows] + [
        (n, 4, 1, n == 1) for n, _, _ in matched_rows
    ]
    assert Counter(values(result_df)) == Counter(expected)
