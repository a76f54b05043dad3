"""A quality classifier: Gaussian-kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) turn the kernel into a linear model, whose normal equations are sums
over rows. Training therefore uses every labelled row, while each partition emits only fixed-size partial sums. Isotonic
regression on cross-validated ridge scores then maps each score to the fraction of good documents with that score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from starsift.llm.ragged import RaggedArray
from starsift.llm.text_statistics import STATISTICS, measure
from starsift.llm.texts import map_documents, text_function
from starsift.operators.joins import lookup
from starsift.operators.skew import get_shuffle_partitions
from starsift.shipping import ship_package
from starsift.sources.scratch import Staging

_NUM_FOLDS = 4
_ROWS_PER_TASK = 20_000
# Ridge scores target 0 and 1. Clipping and rounding them bounds the number of distinct scores used for calibration.
_SCORE_RANGE, _SCORE_DIGITS = (-1.0, 2.0), 3


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls, centre: np.ndarray, scale: np.ndarray, num_features: int, bandwidth: float
    ) -> Self:
        """Sample ``num_features`` random features for a kernel with length scale ``bandwidth * scale``."""
        rng = np.random.default_rng(0)
        frequencies = rng.normal(size=(len(centre), num_features)) / (
            bandwidth * scale[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features for each row, with a constant 1 appended for the intercept."""
        cosine_features = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve from raw scores (``levels``) to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability that each document is high quality."""
        return np.interp(
            self.features(statistics) @ self.weights, self.levels, self.chances
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text ``statistics``. Null text is treated as empty; other columns are ignored."""
    return map_documents(
        docs,
        text_function(
            docs.sparkSession,
            _compute_batch_statistics,
            "statistics array<float>",
            1 << 20,
        ),
    )


def train_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    features: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
) -> QualityModel:
    """Train on all :func:`compute_document_statistics` rows whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other label values, null labels and null IDs are ignored. Duplicate or conflicting labels for a document are
    averaged. With only one class, the model always predicts that class; with no labels, it always predicts 0.5.
    """
    ship_package(stats_df.sparkSession)
    labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    targets_df = labels.groupBy("doc_id").agg(avg("quality").alias("target"))
    train_df = lookup(
        stats_df.select("doc_id", "statistics"), targets_df, ["doc_id"], "inner"
    )
    # Assign duplicates to the same fold to prevent leakage during cross-validation.
    fold = pmod(xxhash64("statistics"), lit(_NUM_FOLDS)).alias("fold")

    with Staging(stats_df.sparkSession, "quality-examples") as staging:
        train_df, num_examples = staging.stage_counted(
            train_df.select("statistics", "target", fold)
        )
        feature_map = FourierFeatures.drawn(
            *_compute_mean_and_std(train_df), features, bandwidth
        )
        if not num_examples:
            return QualityModel(
                feature_map, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5)
            )
        train_df = train_df.repartition(
            min(
                num_examples // _ROWS_PER_TASK + 1,
                get_shuffle_partitions(stats_df.sparkSession),
            )
        )

        cells = train_df.mapInArrow(
            partial(_accumulate_normal_equations, feature_map),
            "cell long, value double",
        )
        cells = (
            cells.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        fold_sums = (
            cells["value"].to_numpy().reshape(_NUM_FOLDS, features + 1, features + 2)
        )
        total_sums = fold_sums.sum(axis=0)
        cv_weights = np.array(
            [_solve_ridge(total_sums - sums, penalty) for sums in fold_sums]
        )

        cv_scores_df = train_df.mapInArrow(
            partial(_cross_validate, feature_map, cv_weights),
            "level double, target double",
        )
        score_counts = (
            cv_scores_df.groupBy("level")
            .agg(F.sum("target"), count("*"))
            .toArrow()
            .sort_by("level")
        )
    return QualityModel(
        feature_map,
        _solve_ridge(total_sums, penalty),
        *fit_isotonic_regression(
            *(column.to_numpy() for column in score_counts.columns)
        ),
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a 0-1 ``score`` for each :func:`compute_document_statistics` row, including empty texts."""
    ship_package(stats_df.sparkSession)
    return stats_df.select(
        "doc_id", _make_scoring_udf(model)("statistics").alias("score")
    )


def fit_isotonic_regression(
    scores: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing curve by pooling adjacent violators and return each block's mean score and success rate."""
    blocks: list[np.ndarray] = []
    for block in np.column_stack([scores * trials, successes, trials]):
        while blocks and blocks[-1][1] * block[2] >= block[1] * blocks[-1][2]:
            block = block + blocks.pop()
        blocks.append(block)
    score_sums, successes, trials = np.array(blocks).T
    return score_sums / trials, successes / trials


def _compute_batch_statistics(texts: RaggedArray) -> tuple[pa.Array]:
    return (RaggedArray.of_matrix(measure(texts)).as_lists(),)


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _make_scoring_udf(model: QualityModel) -> Callable[[str], Column]:
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(np.round(model(_to_matrix(statistics)), 6))

    return arrow_udf(score, "double")


def _compute_mean_and_std(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation, flooring the latter so near-constant statistics do not dominate."""
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    summary_df = train_df.agg(
        *(
            array(*(zeroifnull(agg_fn(c)) for c in columns))
            for agg_fn in (avg, stddev_pop)
        )
    )
    mean, std = np.round(summary_df.first(), 6)
    return mean, np.maximum(std, 0.05)


def _accumulate_normal_equations(
    feature_map: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's partial sums of ``[X'X | X'y]`` for each fold."""
    num_weights = len(feature_map.phases) + 1
    sums = np.zeros((_NUM_FOLDS, num_weights, num_weights + 1))
    for batch in batches:
        rows = np.column_stack(
            [feature_map(_to_matrix(batch["statistics"])), batch["target"]]
        )
        for fold in range(_NUM_FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            sums[fold] += fold_rows[:, :-1].T @ fold_rows
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _solve_ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the normal equations for the ridge weights, leaving the intercept almost unregularised."""
    penalties = np.append(np.full(len(sums) - 1, penalty), 1e-6)
    return np.linalg.solve(sums[:, :-1] + np.diag(penalties), sums[:, -1])


def _cross_validate(
    feature_map: FourierFeatures,
    cv_weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.vecdot(
            feature_map(_to_matrix(batch["statistics"])),
            cv_weights[batch["fold"].to_numpy()],
        )
        rounded_scores = np.round(np.clip(scores, *_SCORE_RANGE), _SCORE_DIGITS)
        yield pa.record_batch({"level": rounded_scores, "target": batch["target"]})
