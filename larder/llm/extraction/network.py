"""A NumPy bidirectional LSTM over page blocks (based on Leonhardt et al., 2020).

Variable-length pages are batched as packed sequences, without padding: time step t holds the
t-th block of each page that has one, longest page first.
"""

from collections.abc import Sequence

import numpy as np

from larder.llm.extraction.features import (
    NUM_BLOCK_FEATURES,
    WORD_BUCKETS,
    BlockFeatures,
)

Weights = dict[str, np.ndarray]

_WORD_WIDTH = 8
_BLOCK_WIDTH = 48
_STATE_WIDTH = 24
_DIRECTIONS = ("forward", "backward")
_LEARNING_RATE = 0.01
_WORD_LEARNING_RATE = 10.0
_DECAY = 0.02


def initialize_weights(path_width: int, rng: np.random.Generator) -> Weights:
    """Initialize weights randomly. Word embeddings start at 0 so unseen words have no effect."""

    def init_matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, rows**-0.5, (rows, columns))

    weights = {
        "words": np.zeros((WORD_BUCKETS, _WORD_WIDTH)),
        "block": init_matrix(
            path_width + NUM_BLOCK_FEATURES + _WORD_WIDTH + 1, _BLOCK_WIDTH
        ),
        "output": init_matrix(2 * _STATE_WIDTH + _BLOCK_WIDTH, 1)[:, 0],
    }
    for direction in _DIRECTIONS:
        weights[f"{direction} input"] = init_matrix(_BLOCK_WIDTH, 4 * _STATE_WIDTH)
        weights[f"{direction} state"] = init_matrix(_STATE_WIDTH, 4 * _STATE_WIDTH)
        weights[f"{direction} bias"] = np.repeat([0, 1, 0, 0], _STATE_WIDTH)
    return {name: values.astype(np.float32) for name, values in weights.items()}


class _LstmPass:
    """One direction of the LSTM. Gate order is input, forget, output, candidate."""

    def __init__(
        self, weights: Weights, direction: str, blocks: np.ndarray, lengths: np.ndarray
    ):
        self._weights = weights
        self._direction = direction
        self._blocks = blocks
        self._steps = []
        self.states = np.zeros((len(blocks), _STATE_WIDTH), blocks.dtype)

        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[order]
        rows, stride = (
            (ends - lengths[order], 1) if direction == "forward" else (ends - 1, -1)
        )
        input_proj = (
            blocks @ weights[f"{direction} input"] + weights[f"{direction} bias"]
        )
        state = cell = np.zeros((len(lengths), _STATE_WIDTH), blocks.dtype)
        for batch_size in len(lengths) - np.cumsum(np.bincount(lengths))[:-1]:
            rows = rows[:batch_size]
            state = state[:batch_size]
            cell = cell[:batch_size]
            preact = input_proj[rows] + state @ weights[f"{direction} state"]
            preact = preact.reshape(batch_size, 4, -1).swapaxes(0, 1)
            gates = (*_sigmoid(preact[:3]), np.tanh(preact[3]))
            new_cell = gates[1] * cell + gates[0] * gates[3]
            tanh_cell = np.tanh(new_cell)
            self._steps.append((rows, state, cell, gates, tanh_cell))
            self.states[rows] = state = gates[2] * tanh_cell
            rows, cell = rows + stride, new_cell

    def backpropagate(self, d_state: np.ndarray, gradients: Weights) -> np.ndarray:
        """Store this direction's weight gradients in ``gradients`` and return input gradients."""
        recurrent_weights = self._weights[f"{self._direction} state"]
        d_preact = np.zeros((len(d_state), 4 * _STATE_WIDTH), d_state.dtype)
        prev_states = np.zeros_like(d_state)
        d_state_next = np.zeros_like(d_state)
        d_cell_next = np.zeros_like(d_state)
        for (
            rows,
            state,
            cell,
            (i_gate, f_gate, o_gate, candidate),
            tanh_cell,
        ) in reversed(self._steps):
            batch_size = len(rows)
            d_state_total = d_state[rows] + d_state_next[:batch_size]
            d_cell = d_cell_next[:batch_size] + d_state_total * o_gate * (
                1 - tanh_cell * tanh_cell
            )
            d_gates = [
                d_cell * candidate * i_gate * (1 - i_gate),
                d_cell * cell * f_gate * (1 - f_gate),
                d_state_total * tanh_cell * o_gate * (1 - o_gate),
                d_cell * i_gate * (1 - candidate * candidate),
            ]
            d_preact[rows], prev_states[rows] = np.hstack(d_gates), state
            d_state_next[:batch_size], d_cell_next[:batch_size] = (
                d_preact[rows] @ recurrent_weights.T,
                d_cell * f_gate,
            )
        gradients[f"{self._direction} input"] = self._blocks.T @ d_preact
        gradients[f"{self._direction} state"] = prev_states.T @ d_preact
        gradients[f"{self._direction} bias"] = d_preact.sum(axis=0)
        return d_preact @ self._weights[f"{self._direction} input"].T


class ForwardPass:
    """One forward pass of the network. ``margins`` holds each block's main-text logit."""

    def __init__(self, weights: Weights, features: BlockFeatures):
        self._weights, self._features = weights, features
        counts = features.word_counts
        dtype = weights["block"].dtype
        # Approximate sum pooling for short blocks and mean pooling for long ones, so that a
        # long block's word embeddings do not dominate its path features.
        self._word_share = (4 / (counts + 3))[:, None].astype(dtype)
        pooled = np.zeros((len(counts), _WORD_WIDTH), dtype)
        embeddings = weights["words"].take(features.words, axis=0)
        pooled[counts > 0] = np.add.reduceat(
            embeddings, (np.cumsum(counts) - counts)[counts > 0]
        )
        bias = np.ones((len(counts), 1), dtype)
        inputs = pooled * self._word_share, features.paths, features.measures, bias
        self._inputs = np.hstack(inputs, dtype=dtype)
        self._blocks = np.tanh(self._inputs @ weights["block"])
        self._sweeps = [
            _LstmPass(weights, direction, self._blocks, features.page_lengths)
            for direction in _DIRECTIONS
        ]
        self._context = np.hstack(
            [*(lstm_pass.states for lstm_pass in self._sweeps), self._blocks]
        )
        self.margins = self._context @ weights["output"]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over all blocks."""
        weights, features = self._weights, self._features
        d_logits = (_sigmoid(self.margins) - labels) / len(labels)
        gradients = {
            "output": self._context.T @ d_logits,
            "words": np.zeros_like(weights["words"]),
        }
        *d_states, d_block = np.split(
            np.outer(d_logits, weights["output"]),
            [_STATE_WIDTH, 2 * _STATE_WIDTH],
            axis=1,
        )
        for lstm_pass, d_state in zip(self._sweeps, d_states):
            d_block = d_block + lstm_pass.backpropagate(d_state, gradients)
        d_preact = d_block * (1 - self._blocks * self._blocks)
        gradients["block"] = self._inputs.T @ d_preact
        d_pooled = d_preact @ weights["block"][:_WORD_WIDTH].T * self._word_share
        for column, values in enumerate(d_pooled.T):
            d_words = values.repeat(features.word_counts)
            gradients["words"][:, column] = np.bincount(
                features.words, d_words, WORD_BUCKETS
            )
        return gradients


def fit(
    batches: Sequence[tuple[BlockFeatures, np.ndarray]], epochs: int, seed: int
) -> Weights:
    """Train with AdamW. Word embeddings use plain SGD, which keeps rare words near 0."""
    rng = np.random.default_rng(seed)
    weights = initialize_weights(batches[0][0].paths.shape[1], rng)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order, start=1):
        features, labels = batches[batch_index]
        gradients = ForwardPass(weights, features).gradients(labels)
        lr_scale = min(1.0, 2 * (1 - (step - 1) / len(batch_order)))
        weights["words"] -= lr_scale * _WORD_LEARNING_RATE * gradients.pop("words")
        for name, gradient in gradients.items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient * gradient
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
            update = exp_avg[name] / (1 - 0.9**step) / denom + _DECAY * weights[name]
            weights[name] -= lr_scale * _LEARNING_RATE * update
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
