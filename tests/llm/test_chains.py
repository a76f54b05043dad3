"""Test CRF inference against brute-force path enumeration, and gradients against finite differences."""

from itertools import product

import numpy as np
import pytest

from starsift.llm import chains
from starsift.llm.bilstm import BiLstmCrf


def path_score(scores, transitions, path):
    return scores[path, range(len(path))].sum() + transitions[path[:-1], path[1:]].sum()


def log_forward(scores, transitions):
    log_alphas = [scores[:, 0]]
    for emission in scores.T[1:]:
        log_alphas.append(
            np.logaddexp.reduce(log_alphas[-1][:, None] + transitions) + emission
        )
    return np.array(log_alphas).T


@pytest.mark.parametrize("seed", range(5))
def test_posteriors_match_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (3, 10))
    transitions = rng.normal(0, 2, (3, 3))
    expected = []
    for chain in np.split(scores, [4, 5], axis=1):
        weights = np.zeros_like(chain)
        for path in product(range(3), repeat=chain.shape[1]):
            weights[path, range(len(path))] += np.exp(
                path_score(chain, transitions, path)
            )
        expected.append(weights / weights.sum(axis=0))
    start_mask = np.isin(range(10), [0, 4, 5])
    assert chains.compute_posteriors(scores, start_mask, transitions) == pytest.approx(
        np.hstack(expected), abs=1e-5
    )


def test_evidence_propagates_across_blocks():
    scores = np.zeros((2, 1_000))
    transitions = 12 * np.eye(2)
    scores[0, 0], scores[1, -1] = 3, 1
    log_weights = (
        log_forward(scores, transitions)
        + log_forward(scores[:, ::-1], transitions.T)[:, ::-1]
        - scores
    )
    posteriors = chains.compute_posteriors(scores, np.arange(1_000) == 0, transitions)
    assert posteriors == pytest.approx(
        np.exp(log_weights - np.logaddexp.reduce(log_weights)), abs=1e-4
    )


@pytest.mark.parametrize("seed", range(40))
def test_pruned_search_finds_best_path(seed):
    rng = np.random.default_rng(seed)
    gains = rng.normal(-1.5, 3, (2, 7))
    transitions = rng.normal(0, 1, (3, 3)) + np.eye(3)
    scores = np.pad(gains, ((1, 0), (1, 1)))
    best_path = max(
        product(range(3), repeat=7),
        key=lambda path: path_score(scores, transitions, (0, *path, 0)),
    )
    assert tuple(chains.decode_labels(gains, transitions)) == best_path


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstmCrf(3, rng)
    param_names = ("embedding", "gates", "output", "bias", "transitions")
    for name in param_names:
        setattr(model, name, getattr(model, name).astype(float))
    windows = rng.integers(20, size=(4, 6))
    labels = rng.integers(3, size=(4, 6))

    def compute_loss():
        scores = np.pad(model.gains(windows), ((1, 0), (0, 0), (0, 0))).swapaxes(0, 1)
        log_partition = sum(
            np.logaddexp.reduce(log_forward(emissions, model.transitions)[:, -1])
            for emissions in scores
        )
        return log_partition - sum(
            path_score(emissions, model.transitions, path)
            for emissions, path in zip(scores, labels)
        )

    for name, gradient in zip(param_names, model.gradients(windows, labels)):
        original = getattr(model, name)
        step = rng.normal(0, 1e-5, gradient.shape)
        losses = []
        for param_value in (original + step, original - step, original):
            setattr(model, name, param_value)
            losses.append(compute_loss())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.vdot(gradient, step), rel=1e-3
        )


@pytest.mark.parametrize("length", [127, 128, 129, 256, 1_000])
@pytest.mark.parametrize("tied", [False, True])
def test_blockwise_decoding_matches_full_viterbi_score(length, tied):
    rng = np.random.default_rng(length)
    gains = rng.normal(0.5, 1, (3, 3 * length))
    transitions = rng.normal(size=(4, 4)) + 3 * np.eye(4)
    gains[:, length : length + 5] = -1e4
    if tied:
        gains = np.round(gains)
        transitions = np.round(transitions)
    scores = np.pad(gains, ((1, 0), (0, 0)))
    best_scores = np.array([0, -np.inf, -np.inf, -np.inf])
    for emission in scores.T:
        best_scores = (best_scores[:, None] + transitions).max(axis=0) + emission

    path = np.pad(chains.decode_labels(gains, transitions), 1)

    actual_score = (
        scores[path[1:-1], np.arange(3 * length)].sum()
        + transitions[path[:-1], path[1:]].sum()
    )
    assert actual_score == pytest.approx(
        (best_scores + transitions[:, 0]).max(), abs=1e-6
    )
