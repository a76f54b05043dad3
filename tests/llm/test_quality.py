"""Test the quality classifier's components and held-out accuracy. The low-quality text is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from starsift.llm import quality, queries
from starsift.llm.ragged import RaggedArray
from starsift.llm.text_statistics import STATISTICS, measure
from tests.llm.corpus import numbered, generate_text, table, write_tables
from tests.support import values


def test_computes_statistics_for_short_text():
    text_stats, null_stats = measure(
        RaggedArray.of_binary(pa.array(["Go go go, élan!\n#1\n#1", None]))
    )
    ratios = {
        name: value**2
        for name, value in zip(STATISTICS, text_stats)
        if not name.startswith("log")
    }
    char_counts = {
        "capitals": 1,
        "digits": 2,
        "sentence_marks": 1,
        "symbols": 3,
        "spaces": 5,
    }
    word_counts = {
        "short_words": 5,
        "stuttered_words": 1,
        "different_words": 5,
        "commonest_word": 2,
        "repeated_lines": 2,
    }
    expected = {name: n / 21 for name, n in char_counts.items()} | {
        name: n / 6 for name, n in word_counts.items()
    }
    assert ratios == pytest.approx(expected, rel=1e-5)
    assert (
        np.expm1(text_stats[:3]) == pytest.approx([21, 16 / 6, 2], rel=1e-5)
        and not null_stats.any()
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = quality.FourierFeatures.drawn(
        np.zeros(3), np.ones(3), 20_000, bandwidth=1.5
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 1.5**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = quality.fit_isotonic_regression(
        np.array([0.0, 1, 2, 3]), np.array([0, 1, 1, 2]), np.array([2, 1, 3, 2])
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_distributed_fit_matches_local_fit_and_learns_circular_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_ROWS_PER_TASK", 500)
    points = np.zeros((2_000, len(STATISTICS)), np.float32)
    points[:, :2] = np.random.default_rng(2).normal(size=(2_000, 2))
    in_circle = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    stats_df = spark.createDataFrame(
        enumerate(points.tolist()), "doc_id long, statistics array<float>"
    )
    labels_df = spark.createDataFrame(table("labels", enumerate(in_circle[:1_500])))

    model = quality.train_quality_model(
        stats_df, labels_df, features=64, bandwidth=1.5, penalty=0.1
    )

    features = model.features(points[:1_500])
    expected_weights = np.linalg.solve(
        features.T @ features + np.diag([0.1] * 64 + [0]),
        features.T @ in_circle[:1_500],
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-4)
    assert np.mean((model(points[1_500:]) >= 0.5) == in_circle[1_500:]) > 0.95


def test_classifies_held_out_documents_of_both_classes(spark, sample):
    held_out_df = queries.quality_scores(spark, sample).where("held_out")
    held_out_df = held_out_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    class_means = values(
        held_out_df.groupBy("quality").agg(avg("predicted"), avg("score"))
    )
    assert [row[1:] for row in class_means] == [
        pytest.approx((label, label), abs=0.1) for label in (0, 1)
    ]


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([(0, None), (None, 1), (1, 7), (99, 1)], 0.5),
        ([(0, 1), (0, 1), (1, 1)], 1),
        ([(0, 0), (0, 0), (0, 1)], 1 / 3),
    ],
    ids=["no labels", "one class", "conflict"],
)
def test_degenerate_labels_produce_constant_score(spark, labels, score):
    stats_df = quality.compute_document_statistics(
        numbered(spark, ["Kalo mitu.", "$$$", None])
    )
    model = quality.train_quality_model(
        stats_df, spark.createDataFrame(table("labels", labels))
    )
    assert values(quality.score_quality(stats_df, model), "score") == pytest.approx(
        [score] * 3, abs=1e-5
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rng = Random(3)
    docs = [
        (n, generate_text(rng, 30).replace(" ", " " if n % 2 else "!! "))
        for n in range(90)
    ]

    def compute_scores(labels):
        data_dir = write_tables(
            tmp_path_factory.mktemp("labels"), documents=docs, labels=labels
        )
        return values(queries.quality_scores(spark, data_dir))

    baseline = compute_scores([(n, n % 2) for n in range(90)])
    assert [predicted for *_, predicted in baseline] == [0, 1] * 45
    assert (
        compute_scores([(n, (n + held_out) % 2) for n, held_out, *_ in baseline])
        == baseline
    )
