"""Language identification with unigram models, marginalized over segmentations.

All languages share one public subword vocabulary, and each has its own piece probabilities. A word's likelihood is
the sum over all its segmentations, computed with the forward algorithm. A text's likelihood is the product over its
words. The probabilities are learned from all labelled texts by expectation-maximization (EM).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from clickloom.llm.arrays import (
    factorize,
    offsets_to_parent_indices,
    portions,
    concat_ranges,
    segment_sums,
)
from clickloom.llm.tables import stored
from clickloom.llm.tasks import (
    BATCH_BYTES,
    TextCache,
    arrow_schema,
    to_record_batch,
    limit_arrow_batch_size,
    broadcast_per_worker,
    with_computed_columns,
)
from clickloom.llm.texts import TextArray
from clickloom.storage.workspace import release

UNDETERMINED = "und"
EM_STEPS = 3
SMOOTHING = 1e-3
MAX_LANGUAGES = 1_000

# Log likelihood of a byte drawn uniformly from the 26 letters and the space.
_BASELINE_LOG_PROB = -np.log(27)
_MAX_WORD_LENGTH = 64
_LATTICE_CELLS = 1 << 20
_MAX_BUFFERED_COUNTS = 1_000_000
_WORD_COUNTS_SCHEMA = "lang string, word string, count bigint"
_PIECE_COUNTS_SCHEMA = "cell bigint, expected double"


class Vocabulary:
    """A byte-level trie of subword pieces. Words start with a space, and every single byte is a piece."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = sorted({*pieces, *(bytes([code]) for code in range(256))})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        state_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        transitions = sorted(
            (state_ids[prefix[:-1]] * 256 + prefix[-1], state_ids[prefix])
            for prefix in prefixes[1:]
        )
        self._moves, self._targets = np.array(transitions).T.copy()
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[state_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def matches(self, words: TextArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each piece length with the start offsets and piece ids of its matches in ``words``."""
        start = np.arange(len(words.data))
        word_end = np.repeat(words.offsets[1:], words.lengths)
        state, length = np.zeros(len(start), np.int64), 0
        while len(start):
            transition = state * 256 + words.codes[start + length]
            index = np.minimum(
                np.searchsorted(self._moves, transition), len(self._moves) - 1
            )
            is_prefix = self._moves[index] == transition
            state = self._targets[index]
            length = length + 1
            is_piece = is_prefix & (self._piece_at[state] >= 0)
            yield length, start[is_piece], self._piece_at[state[is_piece]]
            can_extend = is_prefix & (start + length < word_end)
            start = start[can_extend]
            word_end = word_end[can_extend]
            state = state[can_extend]


def read_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece vocabulary, skipping control, unknown and byte pieces. Piece scores are ignored."""
    model = SentencePieceProcessor(model_file=path)
    piece_ids = (
        n
        for n in range(len(model))
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
    )
    return Vocabulary(
        [
            model.id_to_piece(piece_id).replace("▁", " ").encode()
            for piece_id in piece_ids
        ]
    )


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, words: TextArray, vocabulary: Vocabulary):
        word_indices = offsets_to_parent_indices(words.offsets)
        positions = concat_ranges(0, words.lengths)
        matches = [
            (np.full(len(start), length), start, piece)
            for length, start, piece in vocabulary.matches(words)
        ]
        length, start, piece = map(np.concatenate, zip(*matches, strict=True))
        # Edges with the same position in their word and the same length share no nodes, so they run in a single step.
        step = positions[start] * (length.max() + 1) + length
        order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")
        self._steps = [
            slice(*span)
            for span in pairwise(
                np.flatnonzero(np.diff(step[order], prepend=-1, append=-1))
            )
        ]
        self.word = word_indices[start[order]]
        self.piece = piece[order]
        self._from = start[order] + self.word
        self._to = self._from + length[order]
        self._first = words.offsets[:-1] + np.arange(len(words))
        self._last = words.offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalized over all paths. ``weights`` are edge log probabilities."""
        return self._sweep(weights, self._first, self._from, self._to, self._steps)[
            self._last
        ]

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        forward = self._sweep(weights, self._first, self._from, self._to, self._steps)
        backward = self._sweep(
            weights, self._last, self._to, self._from, self._steps[::-1]
        )
        return np.exp(
            forward[self._from]
            + weights
            + backward[self._to]
            - forward[self._last][self.word]
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        log_probs = np.full(
            (self._last[-1] + 1, *weights.shape[1:]), -np.inf, weights.dtype
        )
        log_probs[start_nodes] = 0
        for step in steps:
            incoming = log_probs.take(sources[step], axis=0) + weights[step]
            log_probs[targets[step]] = np.logaddexp(
                log_probs.take(targets[step], axis=0), incoming
            )
        return log_probs


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities, with one row per piece and one column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log likelihood of each word in each language."""
        likelihoods = np.empty((len(words), len(self.languages)))
        for chunk in portions(
            pc.binary_length(words).to_numpy() * len(self.languages), _LATTICE_CELLS
        ):
            lattice = Lattice(TextArray.of(words[chunk]), self.vocabulary)
            likelihoods[chunk] = lattice.log_likelihoods(
                self.log_probabilities.take(lattice.piece, axis=0)
            )
        return likelihoods


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    steps: int = EM_STEPS,
    smoothing: float = SMOOTHING,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with no language or no words.

    The corpus is scanned once to count words. Each of the ``steps`` EM iterations scans those counts and collects
    one expected count per piece and language. ``smoothing`` is the probability mass spread uniformly over all
    pieces, so that an unseen piece has the same penalty in every language.
    """
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = read_vocabulary(vocabulary_path)
    schema = arrow_schema(_WORD_COUNTS_SCHEMA)
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_words(batches, schema), _WORD_COUNTS_SCHEMA
    )
    word_counts = stored(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang
        for row in word_counts.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang holds more than {MAX_LANGUAGES} values; it should name languages"
        )

    shape = (len(vocabulary.pieces), len(languages))
    model = LanguageModel(
        vocabulary, languages, np.full(shape, -np.log(shape[0]), np.float32)
    )
    for _ in range(steps if languages else 0):
        totals = _expected_piece_counts(word_counts, model).toArrow()
        expected_counts = np.zeros(shape)
        expected_counts.flat[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
        probabilities = (1 - smoothing) * expected_counts / expected_counts.sum(
            axis=0
        ) + smoothing / shape[0]
        model = LanguageModel(
            vocabulary, languages, np.log(probabilities).astype(np.float32)
        )
    release(word_counts)
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, with_fit: bool = False
) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, and its posterior probability as ``score``.

    The prior is uniform, and ties are broken by language name. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if the model has no languages. Returns one row per input row and reads only the
    ``text`` column. Existing columns with the same names as the output columns are overwritten.

    The posterior only compares known languages, so it is also high for gibberish. ``with_fit`` adds a ``fit`` column:
    the per-byte log likelihood of the words in the predicted language, minus a uniform random baseline. It is 0 for
    ``und``. Tokens containing digits, such as keys and hashes, only count towards it if the text has no other words.
    """
    score_cols = ["score", "fit"] if with_fit else ["score"]
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED)} | dict.fromkeys(score_cols, lit(0.0))
        )
    labels = pa.array([*model.languages, UNDETERMINED])

    def compute_token_features(tokens: TextArray) -> pa.Array:
        """Return each token's log likelihoods, the byte length of its words (0 if no letters) and a has-digit flag."""
        words, offsets = _extract_words(tokens.to_arrow())
        unique_words, indices = factorize(words)
        has_letter = pc.match_substring_regex(tokens.to_arrow(), r"\pL").to_numpy(
            zero_copy_only=False
        )
        has_digit = pc.match_substring_regex(tokens.to_arrow(), "[0-9]").to_numpy(
            zero_copy_only=False
        )
        n_bytes = segment_sums(pc.binary_length(words).to_numpy(), offsets) * has_letter
        features = np.column_stack(
            [
                segment_sums(model.log_likelihoods(unique_words)[indices], offsets),
                n_bytes,
                has_digit,
            ]
        )
        return pa.FixedSizeListArray.from_arrays(
            features.astype(np.float32).ravel(), len(labels) + 1
        )

    feature_cache = broadcast_per_worker(
        docs.sparkSession, TextCache(compute_token_features)
    )

    def predict(texts: TextArray) -> list:
        tokens, offsets = texts.words()
        features, indices = feature_cache.value(tokens)
        columns = features.flatten().to_numpy().reshape(-1, len(labels) + 1).T
        *likelihoods, n_bytes = (
            segment_sums(column.astype(np.float64)[indices], offsets)
            for column in columns[:-1]
        )
        likelihoods = np.array(likelihoods)
        posterior = 1 / np.exp(likelihoods - likelihoods.max(axis=0)).sum(axis=0)
        label_ids = np.where(n_bytes > 0, likelihoods.argmax(axis=0), len(labels) - 1)
        fit_scores = (
            [_compute_fit_scores(columns, indices, offsets, likelihoods.argmax(axis=0))]
            if with_fit
            else []
        )
        return [
            labels.take(label_ids),
            *(np.where(n_bytes > 0, values, 0) for values in (posterior, *fit_scores)),
        ]

    # Limit the chunk size, since each distinct token in a chunk needs one value per language.
    chunk_bytes = min(BATCH_BYTES, 16 * BATCH_BYTES // len(labels))
    schema = ", ".join(["lang_pred string", *(f"{name} double" for name in score_cols)])
    return with_computed_columns(docs, predict, schema, portion_bytes=chunk_bytes)


def _compute_fit_scores(
    features: np.ndarray, indices: np.ndarray, offsets: np.ndarray, lang_ids: np.ndarray
) -> np.ndarray:
    """Score each text's fit to its language in ``lang_ids``. ``indices`` maps tokens to columns of ``features``."""
    text_indices = offsets_to_parent_indices(offsets)
    likelihood, n_bytes = (
        features[row, indices].astype(np.float64)
        for row in (lang_ids[text_indices], -2)
    )
    has_no_digit = features[-1, indices] == 0
    mask = (
        has_no_digit
        | (segment_sums(n_bytes * has_no_digit, offsets) == 0)[text_indices]
    )
    return (
        segment_sums(likelihood * mask, offsets)
        / np.maximum(segment_sums(n_bytes * mask, offsets), 1)
        - _BASELINE_LOG_PROB
    )


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Extract the runs of letters and marks from each token, lowercased and prefixed with a space.

    Runs are split every ``_MAX_WORD_LENGTH`` characters so that text without spaces can also be scored in parallel.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+", " ")
    if (pc.max(pc.binary_length(normalized)).as_py() or 0) > _MAX_WORD_LENGTH:
        is_long = pc.greater(pc.binary_length(normalized), _MAX_WORD_LENGTH)
        split_tokens = pc.replace_substring_regex(
            normalized.filter(is_long), f"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 "
        )
        normalized = pc.replace_with_mask(normalized, is_long, split_tokens)
    words, offsets = TextArray.of(normalized).words()
    return pc.binary_replace_slice(words.to_arrow(), 0, 0, " "), offsets


def _count_words(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for token_counts in _count_tokens(batches):
        words, offsets = _extract_words(token_counts["word"].combine_chunks())
        totals = _sum_word_counts(
            [
                token_counts.take(offsets_to_parent_indices(offsets)).set_column(
                    1, "word", words
                )
            ]
        )
        yield from totals.cast(schema).to_batches()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield token counts per language, pre-aggregated over as many batches as fit in the in-memory buffer."""
    buffer = []
    for batch in batches:
        for language in batch["lang"].unique():
            tokens, _ = TextArray.of(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ).words()
            unique_tokens, counts = pc.value_counts(tokens.to_arrow()).flatten()
            buffer.append(
                pa.table(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "word": unique_tokens,
                        "count": counts,
                    }
                )
            )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield _sum_word_counts(buffer)
            buffer = []
    if buffer:
        yield _sum_word_counts(buffer)


def _sum_word_counts(counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by(["lang", "word"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.select(["lang", "word", "count_sum"]).rename_columns(
        ["lang", "word", "count"]
    )


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute expected counts per piece and language (the E-step), keyed by flat index into the model's matrix."""
    schema = arrow_schema(_PIECE_COUNTS_SCHEMA)
    weights = model.log_probabilities.ravel().astype(np.float64)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(weights))
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
            lattice = Lattice(TextArray.of(batch["word"]), model.vocabulary)
            cell = lattice.piece * len(model.languages) + lang_ids[lattice.word]
            np.add.at(
                expected,
                cell,
                lattice.edge_posteriors(weights[cell])
                * batch["count"].to_numpy()[lattice.word],
            )
        yield to_record_batch(
            [np.flatnonzero(expected), expected[expected > 0]], schema
        )

    return (
        word_counts.mapInArrow(accumulate_counts, _PIECE_COUNTS_SCHEMA)
        .groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
    )
