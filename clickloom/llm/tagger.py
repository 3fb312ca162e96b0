"""Text span tagging with a linear-chain conditional random field (CRF) on word shapes, one sequence per line."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickloom.llm.arrays import (
    factorize,
    mix,
    lengths_to_offsets,
    offsets_to_parent_indices,
    lookup_indices,
    concat_ranges,
)
from clickloom.llm.crf import Chains
from clickloom.llm.texts import TextArray

NEIGHBOUR_OFFSETS = (-2, -1, 0, 1, 2)

_DIGITS = string.digits.encode()
_LOWER = string.ascii_lowercase.encode() + bytes(range(128, 256))
_UPPER = string.ascii_uppercase.encode()
_JOINERS = b"@._+-:/"
_SHAPE_TABLE = bytes.maketrans(
    _DIGITS + _LOWER + _UPPER,
    b"0" * len(_DIGITS) + b"a" * len(_LOWER) + b"A" * len(_UPPER),
)
_SHAPE_BITS = np.array(
    [1 << (b"0aA(" + _JOINERS).find(code) + 1 for code in range(256)], np.uint64
)
_LENGTH_CLASSES = (2, 3, 4, 5, 7, 10, 13, 20, 32)
_LINES_PER_BATCH = 64
_MIN_OCCURRENCES = 3
# Penalty for an invalid BIO transition, i.e. continuing a span that was never started.
_IMPOSSIBLE_SCORE = -100.0


class Tokens:
    """Alphanumeric tokens in a batch of texts, including leading or joining punctuation, as in ``+1`` or ``a.b``."""

    def __init__(self, texts: TextArray):
        is_alnum = texts.is_among(_DIGITS + _LOWER + _UPPER)
        follows_joiner = np.zeros(len(is_alnum) + 1, bool)
        follows_joiner[1:-1] = texts.is_among(_JOINERS)[:-1] & is_alnum[1:]
        after_parens = np.flatnonzero(texts.codes[:-1] == ord("(")) + 1
        follows_joiner[after_parens] = np.isin(texts.codes[after_parens], list(_DIGITS))
        follows_joiner[texts.offsets] = False
        in_token = is_alnum | follows_joiner[1:]
        self.starts, self.ends = texts.runs(in_token)
        words = TextArray(
            texts.codes[in_token].tobytes(), lengths_to_offsets(self.ends - self.starts)
        )
        unique_words, self._word = factorize(words.to_arrow())
        self.features = _extract_features(TextArray.of(unique_words))
        line_starts = np.append(np.flatnonzero(texts.codes == ord("\n")), texts.offsets)
        self.line_offsets = np.unique(np.searchsorted(self.starts, line_starts))

    def words_at(self, offset: int) -> np.ndarray:
        """Return the ``features`` row of each token's neighbour at ``offset``, or -1 if it is outside the line."""
        word_indices = np.roll(self._word, -offset)
        for step in range(abs(offset)):
            boundary = (
                self.line_offsets[:-1] + step
                if offset < 0
                else self.line_offsets[1:] - 1 - step
            )
            word_indices[boundary.clip(0, len(word_indices) - 1)] = -1
        return word_indices


@dataclass(frozen=True)
class Tagger:
    """A fitted BIO tagger. State 0 is outside any span; every other state begins or continues a span of one kind.

    ``weights`` is indexed by neighbour, feature and state. The last feature represents unknown ones and has weight 0.
    """

    kinds: list[str]
    state_kinds: np.ndarray
    state_continues: np.ndarray
    features: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: TextArray) -> list[tuple[int, str, int, int]]:
        """Return the predicted spans as ``(text_index, kind, start, end)``, in code points with an exclusive end."""
        tokens = Tokens(texts)
        states = self._states(tokens)
        kind_ids = self.state_kinds[states]
        continues = np.append(
            self.state_continues[states] & (kind_ids == np.roll(kind_ids, 1)), False
        )
        continues[tokens.line_offsets] = False
        first = np.flatnonzero((kind_ids >= 0) & ~continues[:-1])
        last = np.flatnonzero((kind_ids >= 0) & ~continues[1:])
        rows = np.searchsorted(texts.offsets, tokens.starts[first], "right") - 1
        bounds = _byte_to_char_offsets(
            texts,
            np.array([tokens.starts[first], tokens.ends[last], texts.offsets[rows]]),
        )
        predictions = zip(
            rows.tolist(),
            kind_ids[first].tolist(),
            *(bounds[:2] - bounds[2]).tolist(),
            strict=True
        )
        return [
            (row, self.kinds[kind_id], start, end)
            for row, kind_id, start, end in predictions
        ]

    def _states(self, tokens: Tokens) -> np.ndarray:
        chains = Chains(tokens.line_offsets)
        scores = np.zeros((len(chains.order), len(self.state_kinds)), np.float32)
        feature_ids = _lookup_feature_indices(tokens, self.features)
        for offset, weights in zip(NEIGHBOUR_OFFSETS, self.weights, strict=True):
            word_scores = sum(weights.take(column, axis=0) for column in feature_ids.T)
            scores += word_scores.take(tokens.words_at(offset)[chains.order], axis=0)
        scores[
            : len(tokens.line_offsets) - 1, self.state_continues
        ] += _IMPOSSIBLE_SCORE
        states = np.empty(len(scores), np.int64)
        states[chains.order] = chains.best_states(
            np.ascontiguousarray(scores.T), self.transitions
        )
        return states


def fit_tagger(
    texts: TextArray,
    spans: list[tuple[int, str, int, int]],
    epochs: int,
    learning_rate: float = 0.25,
) -> Tagger:
    """Fit a tagger by maximising the likelihood of the labelled spans with AdaGrad. Training is deterministic."""
    tokens = Tokens(texts)
    kinds = sorted({kind for _, kind, _, _ in spans})
    labels, targets = np.unique(
        np.append(_encode_bio_labels(texts, tokens, spans, kinds), 0),
        return_inverse=True,
    )
    unique_features, counts = np.unique(
        tokens.features[tokens.words_at(0)], return_counts=True
    )
    features = pa.array(unique_features[counts >= _MIN_OCCURRENCES])
    feature_ids = _lookup_feature_indices(tokens, features)
    rows_per_neighbour = len(features) + 1
    active_features = np.hstack(
        [
            feature_ids[tokens.words_at(d)] + i * rows_per_neighbour
            for i, d in enumerate(NEIGHBOUR_OFFSETS)
        ]
    )

    state_kinds = (labels - 1) // 2
    state_continues = (labels > 0) & (labels % 2 == 0)
    transitions = _IMPOSSIBLE_SCORE * (
        state_continues & (state_kinds[:, None] != state_kinds)
    )
    weights = np.zeros((len(NEIGHBOUR_OFFSETS) * rows_per_neighbour, len(labels)))
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]
    lengths = np.diff(tokens.line_offsets)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled_lines = rng.permutation(len(lengths))
        for batch_start in range(0, len(shuffled_lines), _LINES_PER_BATCH):
            lines = shuffled_lines[batch_start : batch_start + _LINES_PER_BATCH]
            batch = concat_ranges(tokens.line_offsets[lines], lengths[lines])
            gradients = _compute_gradients(
                weights,
                transitions,
                active_features[batch],
                targets[batch],
                lengths_to_offsets(lengths[lines]),
            )
            for parameter, gradient, accumulator in zip(
                (weights, transitions), gradients, accumulators, strict=True
            ):
                accumulator += gradient**2
                parameter -= learning_rate * gradient / np.sqrt(accumulator)
            weights[len(features) :: rows_per_neighbour] = 0
    weights = weights.reshape(len(NEIGHBOUR_OFFSETS), rows_per_neighbour, -1).astype(
        np.float32
    )
    return Tagger(kinds, state_kinds, state_continues, features, weights, transitions)


def _compute_gradients(
    weights: np.ndarray,
    transitions: np.ndarray,
    active_features: np.ndarray,
    targets: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log likelihood: expected counts minus observed counts."""
    chains = Chains(offsets)
    rows = active_features[chains.order]
    emission_grads, transition_grads = chains.expectations(
        weights[rows].sum(axis=1).T, transitions
    )
    emission_grads[targets[chains.order], np.arange(len(targets))] -= 1
    successors = concat_ranges(offsets[:-1] + 1, np.diff(offsets) - 1)
    np.subtract.at(transition_grads, (targets[successors - 1], targets[successors]), 1)
    weight_grads = [
        np.bincount(rows.ravel(), np.repeat(grad, rows.shape[1]), len(weights))
        for grad in emission_grads
    ]
    return np.column_stack(weight_grads), transition_grads


def _encode_bio_labels(
    texts: TextArray,
    tokens: Tokens,
    spans: list[tuple[int, str, int, int]],
    kinds: list[str],
) -> np.ndarray:
    """Label tokens 0 outside a span, ``2 * kind + 1`` for the first it overlaps and ``2 * kind + 2`` for the rest."""
    labels = np.zeros(len(tokens.starts), np.int64)
    starts, ends, offsets = (
        _byte_to_char_offsets(texts, pos)
        for pos in (tokens.starts, tokens.ends, texts.offsets)
    )
    for row, kind, start, end in spans:
        start, end = np.clip(
            [offsets[row] + start, offsets[row] + end], offsets[row], offsets[row + 1]
        )
        span_labels = labels[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
        ]
        span_labels[:] = 2 * kinds.index(kind) + 2
        span_labels[:1] -= 1
    return labels


def _extract_features(words: TextArray) -> np.ndarray:
    """Hash each word's lowercase form, shape, collapsed shape, character classes, length bucket and prefix."""
    shapes = words.translated(_SHAPE_TABLE)
    starts = words.offsets[:-1]
    is_run_start = np.diff(shapes.codes, prepend=0) != 0
    is_run_start[starts] = True
    short_shapes = TextArray(
        shapes.codes[is_run_start].tobytes(),
        lengths_to_offsets(is_run_start)[words.offsets],
    )
    char_classes = np.zeros(len(words), np.uint64)
    np.bitwise_or.at(
        char_classes,
        offsets_to_parent_indices(short_shapes.offsets),
        _SHAPE_BITS[short_shapes.codes],
    )
    length_feature = char_classes << 8 | np.searchsorted(
        _LENGTH_CLASSES, words.lengths, "right"
    ).astype(np.uint64)
    prefix_feature = (
        np.where(words.lengths > 3, words.eight_bytes()[starts] & 0xFFFFFF, 0) << 16
        | char_classes
    )
    # Include a constant bias feature so that words with an unknown shape default to the majority label.
    form_hashes = (words.lowered().hashes(), shapes.hashes(), short_shapes.hashes())
    columns = np.column_stack(
        [
            *form_hashes,
            char_classes,
            length_feature,
            prefix_feature,
            np.zeros_like(char_classes),
        ]
    )
    return mix(mix(columns) + np.arange(columns.shape[1], dtype=np.uint64))


def _lookup_feature_indices(tokens: Tokens, known_features: pa.Array) -> np.ndarray:
    """Return each distinct word's feature indices, plus a padding row of unknowns for positions outside a line."""
    feature_ids = lookup_indices(tokens.features.ravel(), known_features).reshape(
        tokens.features.shape
    )
    return np.vstack([feature_ids, np.full(feature_ids.shape[1], -1)]) % (
        len(known_features) + 1
    )


def _byte_to_char_offsets(texts: TextArray, byte_offsets: np.ndarray) -> np.ndarray:
    return byte_offsets - np.searchsorted(
        np.flatnonzero(texts.codes & 0xC0 == 0x80), byte_offsets
    )
