"""The arithmetic of a small gated recurrent network, for one batch inside one task.

A step is a few categorical tokens. From its state the network predicts each token of the next
step, then reads that step. The cell is the minGRU of Feng et al. (2024). Its gates depend on the
step alone, so any stretch of steps acts on the state as one affine map: `state * decay + offset`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class RecurrentNetwork:
    """A network's shape. Its weights are one flat vector, so they are easy to send and average."""

    def __init__(self, vocabularies: Sequence[int], hidden: int) -> None:
        self.hidden = hidden
        self._vocabularies = list(vocabularies)
        self._offsets = np.cumsum([0, *vocabularies[:-1]])
        tokens = sum(vocabularies)
        self._shapes = [(tokens, 2 * hidden), (hidden, tokens), (1, tokens)]
        self._ends = np.cumsum([rows * columns for rows, columns in self._shapes])

    def initial_weights(self, seed: int) -> np.ndarray:
        """Small random weights."""
        return np.random.default_rng(seed).normal(0, 0.1, self._ends[-1])

    def effect(
        self, weights: np.ndarray, tokens: np.ndarray, follows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The decay and the offset that each whole sequence applies to the state before it."""
        _, gates, drafts = self._read(weights, tokens)
        decay = ((1 - gates) * follows[..., None]).prod(axis=1)
        return decay, self._states(gates, drafts, follows, 0.0)[1]

    def surprise(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        follows: np.ndarray,
        start: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """The negative log likelihood of each token, given each sequence's state at its `start`.

        `tokens` has the axes sequence, step and kind of token. `follows` has the first two, and is
        false where a step starts afresh instead of continuing the one before.
        """
        seen, gates, drafts = self._read(weights, tokens)
        log_chances = self._predict(
            weights, self._states(gates, drafts, follows, start)[0]
        )
        return -np.add.reduceat(seen * log_chances, self._offsets, axis=2)

    def gradient(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        follows: np.ndarray,
        counted: np.ndarray,
    ) -> np.ndarray:
        """The gradient of the mean total surprise of the `counted` steps."""
        seen, gates, drafts = self._read(weights, tokens)
        states, _ = self._states(gates, drafts, follows, 0.0)
        misses = np.exp(self._predict(weights, states)) - seen
        d_output = misses * counted[..., None] / max(int(counted.sum()), 1)
        d_states = d_output @ self._split(weights)[1].T
        d_after = np.zeros_like(gates)
        for step in reversed(range(1, tokens.shape[1])):
            carried = d_after[:, step] * (1 - gates[:, step]) + d_states[:, step]
            d_after[:, step - 1] = carried * follows[:, step, None]
        d_gates = d_after * (drafts - states) * gates * (1 - gates)
        d_drafts = d_after * gates * (1 - drafts**2)
        pairs = [
            (seen, np.concatenate([d_gates, d_drafts], axis=2)),
            (states, d_output),
        ]
        parts = [
            np.tensordot(inputs, errors, axes=([0, 1], [0, 1]))
            for inputs, errors in pairs
        ]
        return np.concatenate(
            [part.ravel() for part in (*parts, d_output.sum(axis=(0, 1)))]
        )

    def _split(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(weights, self._ends[:-1])
        return [
            part.reshape(shape) for part, shape in zip(parts, self._shapes, strict=True)
        ]

    def _read(self, weights: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each step's tokens one-hot, how far it moves the state, and towards what."""
        embedding = self._split(weights)[0]
        seen = np.zeros((*tokens.shape[:2], len(embedding)), weights.dtype)
        np.put_along_axis(seen, tokens + self._offsets, 1, axis=2)
        for_gate, for_draft = np.split(seen @ embedding, 2, axis=2)
        return seen, 1 / (1 + np.exp(-for_gate)), np.tanh(for_draft)

    @staticmethod
    def _states(
        gates: np.ndarray,
        drafts: np.ndarray,
        follows: np.ndarray,
        state: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The state before each step, and that after the last."""
        states = np.zeros_like(gates)
        for step in range(gates.shape[1]):
            states[:, step] = state * follows[:, step, None]
            state = states[:, step] + gates[:, step] * (
                drafts[:, step] - states[:, step]
            )
        return states, state

    def _predict(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        _, to_output, bias = self._split(weights)
        logits = states @ to_output + bias
        totals = np.log(np.add.reduceat(np.exp(logits), self._offsets, axis=2))
        return logits - np.repeat(totals, self._vocabularies, axis=2)
