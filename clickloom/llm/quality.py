"""Document quality scoring with multiple-instance learning.

Labels are per document, but a single passage can make a document low quality. Each document is therefore modelled as a
bag of passages, and the network in :mod:`clickloom.llm.attention` learns their attention weights.
"""

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, posexplode, struct, xxhash64

from clickloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from clickloom.llm.attention import Weights, fit, forward
from clickloom.llm.tables import sample_by_id
from clickloom.llm.tasks import with_computed_columns
from clickloom.llm.texts import WHITE_SPACE, TextArray

PASSAGE_WORDS = 64
MAX_DOCUMENTS = 6_000
MAX_PASSAGES = 60_000
TRAINING_STEPS = 500

_WORD_BUCKETS = 64
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    string.whitespace,
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(code) in char_class for char_class in _CHAR_CLASSES] for code in range(129)],
    np.float32,
)
_NUM_FEATURES = sum(_CHAR_CLASS_MATRIX.shape) + _WORD_BUCKETS + 4
_SUB_BATCH_BYTES = 1 << 20


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
    steps: int = TRAINING_STEPS,
) -> Weights:
    """Train a model to predict ``quality`` (0 or 1) from document text, joining ``labels`` on ``doc_id``.

    Training uses whole documents sampled by id hash, capped at ``max_documents`` ids and ``max_passages`` passages in
    total. Null labels and ids are dropped, conflicting labels are averaged, and document rows are deduplicated. With
    no labelled documents, the model scores everything 0.5.
    """
    mean_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = sample_by_id(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        max_documents,
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )

    def featurize_batch(batch: TextArray) -> list:
        features, offsets = extract_passage_features(batch)
        serialized = TextArray(
            features.astype("<f2").tobytes(),
            np.arange(len(features) + 1) * 2 * _NUM_FEATURES,
        )
        return [to_list_array(serialized.to_arrow(binary=True), offsets)]

    featurized = with_computed_columns(
        texts, featurize_batch, "passages array<binary>", portion_bytes=_SUB_BATCH_BYTES
    )
    bag_key = struct(xxhash64("doc_id"), xxhash64("text")).alias("bag")
    passages = featurized.select(bag_key, "label", "passages").select(
        "bag", "label", posexplode("passages")
    )
    sample = (
        passages.orderBy("bag", "pos").limit(max_passages + 1).drop("bag").toArrow()
    )
    offsets = np.append(np.flatnonzero(sample["pos"].to_numpy() == 0), len(sample))
    # Drop the last document if it exceeds the cap, as the limit may have truncated it.
    offsets = offsets[offsets <= max_passages]
    instances = np.frombuffer(TextArray.of(sample["col"]).data, "<f2").reshape(
        -1, _NUM_FEATURES
    )
    return fit(instances, offsets, sample["label"].to_numpy()[offsets[:-1]], steps)


def score_quality(docs: DataFrame, model: Weights) -> DataFrame:
    """Add ``score`` (probability of quality 1) and ``key_passage`` (zero-based index of the highest-attention passage).

    The full text is scored, and a null or blank text is treated as one empty passage. Returns one row per input row
    and reads only ``text``. Existing columns with the output names are overwritten.
    """

    def score_batch(texts: TextArray) -> list:
        features, offsets = extract_passage_features(texts)
        result = forward(model, features, offsets)
        attention_order = np.lexsort(
            (-result.attention, offsets_to_parent_indices(offsets))
        )
        return [result.probability, attention_order[offsets[:-1]] - offsets[:-1]]

    return with_computed_columns(
        docs,
        score_batch,
        "score double, key_passage int",
        portion_bytes=_SUB_BATCH_BYTES,
    )


def extract_passage_features(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per ``PASSAGE_WORDS``-word passage, and each text's row offsets.

    The features are the square roots of the relative frequencies of characters, character classes and word hash
    buckets; the duplicate word and bigram ratios within the passage; and its scaled word count and bytes per word.
    """
    word_starts, _ = texts.runs(~texts.is_among(WHITE_SPACE))
    words, word_offsets = texts.lowered().words()
    passage_counts = np.maximum(-(-np.diff(word_offsets) // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    first_word = word_offsets[
        offsets_to_parent_indices(offsets)
    ] + PASSAGE_WORDS * concat_ranges(0, passage_counts)
    first_byte = np.append(word_starts, 0)[first_word]
    first_byte[offsets[:-1]] = texts.offsets[:-1]
    word_bounds = np.append(first_word, len(words))
    byte_bounds = np.append(first_byte, len(texts.data))

    hashes = words.hashes()
    n_words = np.maximum(np.diff(word_bounds), 1)
    char_freqs = _relative_frequencies(np.minimum(texts.codes, 128), byte_bounds, 129)
    bucket_freqs = _relative_frequencies(
        (hashes % _WORD_BUCKETS).astype(np.uint8), word_bounds, _WORD_BUCKETS
    )
    bigram_hashes = hashes * GOLDEN_GAMMA + np.roll(hashes, 1) * _has_predecessor(
        word_bounds
    )
    duplicate_ratios = (
        _count_duplicates(keys, word_bounds) / n_words
        for keys in (hashes, bigram_hashes)
    )
    length_features = (
        np.diff(word_bounds) / PASSAGE_WORDS,
        np.log1p(np.diff(byte_bounds) / n_words) / 2,
    )
    freq_features = np.sqrt(
        np.hstack([char_freqs, char_freqs @ _CHAR_CLASS_MATRIX, bucket_freqs])
    )
    return (
        np.column_stack([freq_features, *duplicate_ratios, *length_features]),
        offsets,
    )


def _relative_frequencies(
    values: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.bincount(
        np.repeat(np.arange(len(sizes)) * n_bins, sizes) + values,
        minlength=len(sizes) * n_bins,
    )
    return (counts.reshape(-1, n_bins) / np.maximum(sizes, 1)[:, None]).astype(
        np.float32
    )


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every element except the first of each list."""
    return concat_ranges(0, np.diff(offsets)) > 0


def _count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the duplicate values in each list, excluding first occurrences."""
    keys = np.sort(
        offsets_to_parent_indices(offsets) << 32 | (hashes >> 32).view(np.int64)
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(offsets) - 1
    )
