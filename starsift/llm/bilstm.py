"""A small character-level bidirectional LSTM with a CRF output layer (Lample et al., 2016), in NumPy.

The network processes fixed-length windows in large batches. Label 0 is the background label; the other labels
are scored relative to it.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from starsift.llm import chains
from starsift.llm.ragged import RaggedArray, lengths_to_offsets
from starsift.llm.texts import is_code_point_start, translate_bytes

WINDOW_SIZE = 128
WINDOW_OVERLAP = 32
PAD_SYMBOL = 0

_STRIDE = WINDOW_SIZE - WINDOW_OVERLAP
_EMBEDDING, _HIDDEN = 8, 12
_WINDOWS_PER_BATCH = 768
_IMPOSSIBLE_SCORE = -1e4

# Each ASCII punctuation mark and letter has its own symbol. Digits share one symbol, as do non-ASCII characters.
_CHAR_GROUPS = [
    "\0",
    " \t",
    "\n\r",
    string.digits,
    *string.punctuation,
    *string.ascii_letters,
    "\x80",
]
_BYTE_TO_SYMBOL = bytes(
    next(
        (n for n, group in enumerate(_CHAR_GROUPS) if chr(b) in group),
        len(_CHAR_GROUPS) - 1,
    )
    for b in range(256)
)

# Where two windows overlap, each window's weight decreases linearly toward its edge. The two weights sum to one.
_OVERLAP_RAMP = (np.arange(WINDOW_OVERLAP, dtype=np.float32) + 0.5) / WINDOW_OVERLAP
_BLEND_WEIGHTS = np.concatenate(
    [
        _OVERLAP_RAMP,
        np.ones(WINDOW_SIZE - 2 * WINDOW_OVERLAP, np.float32),
        _OVERLAP_RAMP[::-1],
    ]
)


def encode_symbols(texts: RaggedArray) -> RaggedArray:
    """Encode each code point as a symbol ID."""
    return translate_bytes(
        texts.where(is_code_point_start(texts.values)), _BYTE_TO_SYMBOL
    )


class _LstmStep(NamedTuple):
    """Activations for one time step, each indexed ``[direction, unit, window]``."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


class BiLstmCrf:
    """A sequence tagger with labels from 0 to ``labels - 1``."""

    def __init__(self, labels: int, rng: np.random.Generator):
        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        # Initialize letters with similar embeddings so that training on some generalizes to the rest.
        self.embedding = sample_normal(1.0, _EMBEDDING, len(_CHAR_GROUPS))
        for letters in (string.ascii_lowercase, string.ascii_uppercase):
            letter_embeddings = sample_normal(0.7, _EMBEDDING, 1) + sample_normal(
                0.1, _EMBEDDING, len(letters)
            )
            self.embedding[:, list(letters.encode().translate(_BYTE_TO_SYMBOL))] = (
                letter_embeddings
            )
        # Rows: input, forget and output gates, then cell candidate. Columns: embedding, previous hidden state, bias.
        self.gates = sample_normal(0.15, 2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1)
        self.gates[:, _HIDDEN : 2 * _HIDDEN, -1] = 0.75
        self.output = sample_normal(0.1, 2, labels - 1, _HIDDEN)
        self.bias = np.full((labels - 1, 1), -1, np.float32)
        self.transitions = np.eye(labels, dtype=np.float32) * 2 - 2

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        num_steps: int,
        lr: float = 0.03,
    ) -> None:
        """Train with Adam on ``num_steps`` batches of symbols and labels, both indexed ``[window, position]``."""
        optimizer = chains.Adam(
            [self.embedding, self.gates, self.output, self.bias, self.transitions],
            lr,
            num_steps,
        )
        for _, (windows, labels) in zip(range(num_steps), batches):
            grads = self.gradients(windows, labels)
            clip_ratio = np.sqrt(sum(float(np.vdot(grad, grad)) for grad in grads)) / (
                10 * len(windows)
            )
            optimizer.step([grad / max(clip_ratio, 1.0) for grad in grads])

    def gains(self, windows: np.ndarray) -> np.ndarray:
        """Return emission scores relative to label 0, indexed ``[label - 1, window, position]``."""
        return self._gains(self._steps(windows), windows.shape)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the negative log-likelihood gradient for each parameter array by backpropagation through time."""
        batch_size, seq_len = windows.shape
        steps = list(self._steps(windows))
        scores = np.pad(
            self._gains(steps, windows.shape).reshape(-1, windows.size),
            ((1, 0), (0, 0)),
        )
        is_sequence_start = np.arange(windows.size) % seq_len == 0
        d_scores, d_transitions = chains.gradients(
            scores, is_sequence_start, self.transitions, labels.ravel()
        )
        d_emissions = d_scores[1:].reshape(-1, batch_size, seq_len).transpose(2, 0, 1)
        d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1)

        inputs, gates, prev_cell, cell_tanh, hidden = map(np.array, zip(*steps))
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        gate_partials = [
            candidate * 2 * in_gate * (1 - in_gate),
            prev_cell * 2 * forget_gate * (1 - forget_gate),
            hidden * 2 * (1 - out_gate),
        ]
        d_preactivations = np.concatenate(
            [*gate_partials, in_gate * (1 - candidate**2)], axis=2
        )
        hidden_wrt_cell = out_gate * (1 - cell_tanh**2)
        d_lstm_output = self.output.mT @ d_emissions
        d_inputs = np.empty_like(inputs)
        d_hidden = 0
        d_cell = 0
        for step in reversed(range(seq_len)):
            d_hidden = d_hidden + d_lstm_output[step]
            d_cell = d_cell + d_hidden * hidden_wrt_cell[step]
            d_preactivations[step] *= np.concatenate(
                [d_cell, d_cell, d_hidden, d_cell], axis=1
            )
            np.matmul(self.gates.mT, d_preactivations[step], out=d_inputs[step])
            d_hidden = d_inputs[step, :, _EMBEDDING:-1]
            d_cell = d_cell * forget_gate[step]

        d_embedded = (
            d_inputs[:, 0, :_EMBEDDING] + d_inputs[::-1, 1, :_EMBEDDING]
        ).transpose(1, 2, 0)
        return [
            np.array(
                [
                    np.bincount(windows.ravel(), grad.ravel(), len(_CHAR_GROUPS))
                    for grad in d_embedded
                ]
            ),
            (d_preactivations @ inputs.mT).sum(axis=0),
            (d_emissions @ hidden.mT).sum(axis=0),
            d_scores[1:].sum(axis=1, keepdims=True),
            d_transitions,
        ]

    def spans(self, texts: RaggedArray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, label, start, end) for each span of code points with the same nonzero label.

        Each text is padded to start in a new window, so its result does not depend on adjacent texts. Scores
        from overlapping windows are blended, then the whole text is decoded as a single Viterbi path.
        """
        symbols = encode_symbols(texts)
        offsets = (
            lengths_to_offsets(-(-(symbols.lengths + WINDOW_OVERLAP) // _STRIDE))
            * _STRIDE
            + WINDOW_OVERLAP
        )
        padded = np.full(offsets[-1], PAD_SYMBOL, np.uint8)
        is_text = np.zeros(offsets[-1], bool)
        for offset, length in zip(offsets.tolist(), symbols.lengths.tolist()):
            is_text[offset : offset + length] = True
        padded[is_text] = symbols.values

        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_SIZE)[
            ::_STRIDE
        ]
        blended = np.zeros((len(self.bias), len(windows) + 1, _STRIDE), np.float32)
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            emissions = np.multiply(
                self.gains(windows[batch_start : batch_start + _WINDOWS_PER_BATCH]),
                _BLEND_WEIGHTS,
                order="C",
            )
            end = batch_start + emissions.shape[1]
            blended[:, batch_start:end] += emissions[:, :, :_STRIDE]
            blended[:, batch_start + 1 : end + 1, :WINDOW_OVERLAP] += emissions[
                :, :, _STRIDE:
            ]
        blended = blended.reshape(len(self.bias), -1)[:, : len(padded)]
        blended[:, np.flatnonzero(~is_text)] = _IMPOSSIBLE_SCORE

        labels = chains.decode_labels(blended, self.transitions)
        boundaries = np.flatnonzero(
            np.diff(labels, prepend=np.int8(0), append=np.int8(0))
        )
        for start, end in zip(boundaries.tolist(), boundaries[1:].tolist()):
            if labels[start]:
                text_index = int(np.searchsorted(offsets, start, "right")) - 1
                yield text_index, int(labels[start]), start - int(
                    offsets[text_index]
                ), end - int(offsets[text_index])

    def _steps(self, windows: np.ndarray) -> Iterator[_LstmStep]:
        """Yield each time step's activations for both directions. Gates use ``sigmoid(2x)``, computed with tanh."""
        embedded = self.embedding.take(windows.T, axis=1)
        hidden = cell = np.zeros((2, _HIDDEN, len(windows)), self.gates.dtype)
        for step in range(windows.shape[1]):
            inputs = np.empty((2, self.gates.shape[2], len(windows)), self.gates.dtype)
            inputs[0, :_EMBEDDING], inputs[1, :_EMBEDDING] = (
                embedded[:, step],
                embedded[:, -1 - step],
            )
            inputs[:, _EMBEDDING:-1], inputs[:, -1] = hidden, 1
            gates = self.gates @ inputs
            np.tanh(gates, out=gates)
            gates[:, : 3 * _HIDDEN] += 1
            gates[:, : 3 * _HIDDEN] *= 0.5
            in_gate, forget_gate, out_gate, candidate = (
                gates[:, n * _HIDDEN : (n + 1) * _HIDDEN] for n in range(4)
            )
            prev_cell, cell = cell, forget_gate * cell
            cell += in_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden = out_gate * cell_tanh
            yield _LstmStep(inputs, gates, prev_cell, cell_tanh, hidden)

    def _gains(self, steps: Iterable[_LstmStep], shape: tuple[int, int]) -> np.ndarray:
        emissions = np.tile(self.bias, (shape[1], 1, shape[0]))
        for position, step in enumerate(steps):
            forward, backward = self.output @ step.hidden
            emissions[position] += forward
            emissions[-1 - position] += backward
        return emissions.transpose(1, 2, 0)
