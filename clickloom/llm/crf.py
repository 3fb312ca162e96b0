"""Batched inference for a linear-chain conditional random field (CRF).

Sequences are sorted by descending length, so each time step is one vectorized operation over all active sequences.
Score matrices have one row per state and one column per token, in time-major order.
"""

import numpy as np

from clickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


class Chains:
    """A batch of token sequences defined by offsets. ``order`` holds the token indices in time-major order."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        self.order = offsets[np.argsort(-lengths, kind="stable")][
            concat_ranges(0, batch_sizes)
        ] + offsets_to_parent_indices(step_offsets)
        step_offsets = step_offsets.tolist()
        # Column slices of the previous and current tokens for each time step after the first.
        triples = zip(step_offsets, step_offsets[1:], step_offsets[2:], strict=False)
        self._steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in triples
        ]

    def best_states(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of every sequence. Modifies ``scores`` in place."""
        transition_scores = transitions.astype(scores.dtype)[:, :, None]
        for prev, curr in self._steps:
            scores[:, curr] += (scores[:, None, prev] + transition_scores).max(axis=0)
            # Only relative scores matter, so normalize to avoid losing float32 precision on long sequences.
            scores[:, curr] -= scores[0, curr].copy()
        states = scores.argmax(axis=0)
        for prev, curr in reversed(self._steps):
            states[prev] = (
                scores[:, prev] + transition_scores[:, states[curr], 0]
            ).argmax(axis=0)
        return states

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token state marginals and expected transition counts using the forward-backward algorithm."""
        potentials = np.exp(scores - scores.max(axis=0), dtype=np.float64)
        transition_potentials = np.exp(transitions)
        forward = potentials / potentials.sum(axis=0)
        backward = np.ones_like(potentials)
        counts = np.zeros_like(transition_potentials)
        for prev, curr in self._steps:
            unnormalized = (
                transition_potentials.T @ forward[:, prev] * potentials[:, curr]
            )
            forward[:, curr] = unnormalized / unnormalized.sum(axis=0)
        for prev, curr in reversed(self._steps):
            message = potentials[:, curr] * backward[:, curr]
            message /= (forward[:, prev] * (transition_potentials @ message)).sum(
                axis=0
            )
            backward[:, prev] = transition_potentials @ message
            counts += forward[:, prev] @ message.T
        return forward * backward, counts * transition_potentials
