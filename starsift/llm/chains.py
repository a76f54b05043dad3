"""Linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001), vectorized over many sequences.

``scores[label, position]`` holds the emission scores of the concatenated sequences, ``start_mask`` marks the first
position of each sequence, and ``transitions[a, b]`` is the score of label ``b`` following label ``a``.
"""

import numpy as np

from starsift.llm.ragged import RaggedArray, concat_ranges, find_true_runs

_BLOCK_SIZE = 128


def compute_posteriors(
    scores: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the posterior probability of each label at each position with the forward-backward algorithm."""
    forward, emissions, backward = _forward_backward(
        scores, start_mask, np.exp(transitions)
    )
    forward *= emissions
    forward *= backward
    return forward / forward.sum(axis=0)


def gradients(
    scores: np.ndarray,
    start_mask: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients for ``scores`` and ``transitions``, given the true ``labels``."""
    exp_transitions = np.exp(transitions)
    forward, emissions, backward = _forward_backward(
        scores, start_mask, exp_transitions
    )
    alpha = forward * emissions
    beta = emissions * backward
    alpha /= alpha.sum(axis=0)
    beta /= (forward * beta).sum(axis=0)

    score_grad = forward * beta
    score_grad[labels, np.arange(len(labels))] -= 1
    next_idx = np.flatnonzero(~start_mask)
    observed_counts = np.bincount(
        labels[next_idx - 1] * len(exp_transitions) + labels[next_idx],
        minlength=exp_transitions.size,
    ).reshape(exp_transitions.shape)
    return (
        score_grad,
        exp_transitions * (alpha[:, next_idx - 1] @ beta[:, next_idx].T)
        - observed_counts,
    )


def decode_labels(margins: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path of a long sequence that is mostly label 0, assuming label 0 before and after it.

    ``margins[label - 1, position]`` is a label's score relative to label 0. Transitioning out of 0 and back has a
    cost, so a position stays 0 unless a span containing it could offset that cost. Only those spans are decoded.
    """
    max_inner_transition = transitions[1:, 1:].max()
    switch_cost = (
        max_inner_transition
        + transitions[0, 0]
        - transitions[0, 1:].max()
        - transitions[1:, 0].max()
    )
    starts, ends = find_true_runs(
        _compute_max_subarray_sums(
            margins.max(axis=0) + (max_inner_transition - transitions[0, 0])
        )
        >= switch_cost - 1e-3
    )

    positions = concat_ranges(starts, ends)
    scores = np.pad(margins[:, positions].T, ((0, 0), (1, 0)))
    labels = np.zeros(margins.shape[1], np.int8)
    labels[positions] = _viterbi(
        RaggedArray.of_lengths(scores, ends - starts), transitions
    )
    return labels


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with in-place updates and a learning rate that decays to zero."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, grads: list[np.ndarray]) -> None:
        """Apply one gradient update to each parameter array."""
        rate = self._rate * min(1.0, 2 * (1 - self._taken / self._steps))
        self._taken += 1
        rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for param, grad, first_moment, second_moment in zip(
            self._parameters, grads, self._means, self._squares
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-2)


def _forward_backward(
    scores: np.ndarray, start_mask: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the forward messages, emission potentials and backward messages for each label and position."""
    emissions = np.exp(np.maximum(scores - scores.max(axis=0), -30))
    backward = _compute_forward_messages(
        emissions[:, ::-1], np.roll(start_mask, -1)[::-1], exp_transitions.T
    )[:, ::-1]
    return (
        _compute_forward_messages(emissions, start_mask, exp_transitions),
        emissions,
        backward,
    )


def _compute_forward_messages(
    emissions: np.ndarray, start_mask: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Run the forward recursion, vectorized over fixed-size blocks of the sequences.

    Each block is initialized with the preceding block's outgoing message from the previous iteration. At convergence,
    the messages match those of a single sequential pass. The influence of earlier positions decays quickly, so two
    iterations are normally enough.
    """
    num_labels, length = emissions.shape
    padding = -length % _BLOCK_SIZE
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, -1, _BLOCK_SIZE
    )
    emissions = np.ascontiguousarray(emissions.transpose(2, 0, 1))
    is_start = np.ascontiguousarray(
        np.pad(start_mask, (0, padding)).reshape(-1, _BLOCK_SIZE).T
    )
    messages = np.ones_like(emissions)
    while True:
        for step in range(_BLOCK_SIZE):
            belief = messages[step] * emissions[step]
            outgoing = exp_transitions.T @ (belief / belief.sum(axis=0))
            if step + 1 < _BLOCK_SIZE:
                np.copyto(messages[step + 1], outgoing, where=~is_start[step + 1])
        incoming = np.where(is_start[0], 1, np.roll(outgoing, 1, axis=1))
        if np.allclose(incoming, messages[0], rtol=1e-5, atol=0):
            return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
        messages[0] = incoming


def _compute_max_subarray_sums(values: np.ndarray) -> np.ndarray:
    """Return the maximum sum of any subarray containing each position. Reuses buffers, as texts can be very long."""
    prefix_sums = np.zeros(len(values) + 1)
    prefix_sums[1:] = values
    np.cumsum(prefix_sums, out=prefix_sums)
    max_sums = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
    max_sums -= np.minimum.accumulate(prefix_sums, out=prefix_sums)[:-1]
    return max_sums


def _viterbi(spans: RaggedArray, transitions: np.ndarray) -> np.ndarray:
    """Decode the best labels for spans of ``[position, label]`` scores, assuming label 0 before and after each span.

    Long spans, such as tables of numbers, are split into blocks. A coarse pass with one step per block determines
    each block's final label, and then all blocks are decoded in one vectorized pass.
    """
    block_counts = -(-spans.lengths // _BLOCK_SIZE)
    block_idx = concat_ranges(np.zeros_like(block_counts), block_counts)
    block_offsets = np.append(
        np.repeat(spans.offsets[:-1], block_counts) + block_idx * _BLOCK_SIZE,
        len(spans.values),
    )
    is_split = np.repeat(block_counts > 1, block_counts)
    is_last = np.roll(block_idx == 0, -1)
    exit_scores = np.tile(transitions[:, 0], (len(block_idx), 1))

    block_transitions = _compute_block_transitions(
        spans.values,
        block_offsets[:-1][is_split],
        block_offsets[1:][is_split],
        transitions,
    )
    coarse_steps = RaggedArray.of_lengths(
        block_transitions, block_counts[block_counts > 1]
    )
    end_labels = np.zeros_like(block_idx)
    end_labels[is_split] = _decode_best_paths(
        coarse_steps,
        0,
        np.zeros(len(coarse_steps), int),
        exit_scores[: len(coarse_steps)],
    )

    exit_scores[~is_last] = np.where(
        np.arange(len(transitions)) == end_labels[~is_last, None], 0, -np.inf
    )
    prev_labels = np.where(block_idx == 0, 0, np.roll(end_labels, 1))
    return _decode_best_paths(
        RaggedArray(spans.values[:, None], block_offsets),
        transitions,
        prev_labels,
        exit_scores,
    )


def _compute_block_transitions(
    scores: np.ndarray, starts: np.ndarray, ends: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the best path scores as ``[block, a, b]``, for preceding label ``a`` and final label ``b``."""
    transition_scores = transitions.astype(np.float64)[:, :, None]
    best_scores = np.add(transition_scores, scores[starts].T, order="C")
    for step in range(1, (ends - starts).max(initial=0)):
        next_scores = (best_scores[:, :, None] + transition_scores).max(
            axis=1
        ) + scores[np.minimum(starts + step, ends - 1)].T
        np.copyto(best_scores, next_scores, where=starts + step < ends)
    return best_scores.transpose(2, 0, 1)


def _decode_best_paths(
    steps: RaggedArray,
    transitions: np.ndarray | int,
    prev_labels: np.ndarray,
    exit_scores: np.ndarray,
) -> np.ndarray:
    """Run Viterbi decoding, vectorized over all rows.

    A step from label ``a`` to ``b`` scores ``transitions[a, b] + steps.values[position, a, b]``. Each row is preceded
    by the label ``prev_labels[row]``, and its final label adds ``exit_scores[row, label]``.
    """
    longest_first = np.argsort(-steps.lengths)
    starts = steps.offsets[longest_first]
    lengths = steps.lengths[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()
    best_scores = np.where(
        np.arange(exit_scores.shape[1]) == prev_labels[longest_first, None], 0, -np.inf
    )
    backpointers = np.empty((len(steps.values), exit_scores.shape[1]), np.int8)
    for step, count in enumerate(active_counts):
        path_scores = (
            best_scores[:count, :, None]
            + transitions
            + steps.values[starts[:count] + step]
        )
        backpointers[starts[:count] + step], best_scores[:count] = path_scores.argmax(
            axis=1
        ), path_scores.max(axis=1)

    labels = np.empty(len(backpointers), np.int8)
    current_labels = (best_scores + exit_scores[longest_first]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        labels[starts[:count] + step] = current_labels[:count]
        current_labels[:count] = backpointers[
            starts[:count] + step, current_labels[:count]
        ]
    return labels
