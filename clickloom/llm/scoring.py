"""Document likelihood under language models trained on the corpus: context-tree weighting and a unigram baseline."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, zeroifnull

from clickloom.llm.arrays import (
    to_list_array,
    factorize,
    flat,
    lookup_indices,
    segment_sums,
)
from clickloom.llm.blocks import (
    TextBlocks,
    group_by_partition,
    aggregate_corpus_counts,
    hash_to_partition,
)
from clickloom.llm.context_tree import (
    DEPTHS,
    extract_byte_ngrams,
    ngram_to_partition,
    compute_ngram_log_probs,
)
from clickloom.llm.tables import stored, text_digest
from clickloom.llm.tasks import arrow_schema, to_arrow_table
from clickloom.llm.texts import TextArray
from clickloom.operators.skew import salted_join
from clickloom.storage.workspace import release

CONTEXT_BYTES = 4

_SUB_BATCH_BYTES = 2 << 20
_COUNTS_SCHEMA = "keys array<string>, counts array<bigint>, grams array<bigint>, gram_counts array<bigint>"
_NGRAM_LOOKUP_SCHEMA = "block int, grams array<bigint>, log_probabilities array<float>"
_SUMS_SCHEMA = (
    "n_words bigint, known_words bigint, log_counts double, log_probability double"
)

KeyExtractor = Callable[[TextArray], tuple[pa.Array | np.ndarray, np.ndarray]]


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = CONTEXT_BYTES
) -> DataFrame:
    """Train on the rows matching ``is_training`` and score every row. ASCII letters are lowercased first.

    - ``score`` is the log10 probability of the text's bytes and end marker under context-tree weighting, mixed over all
      contexts of up to ``depth`` bytes. ``bits_per_byte`` is the equivalent code length, counting the marker as a byte.
    - ``base_score`` is the log10 probability of its tokens under a unigram model with add-one smoothing. Tokens are
      words split on ASCII whitespace, plus an end marker. ``n_tokens`` counts them, ``n_known`` counts those seen in
      training, and ``train_tokens`` is the total token count of the training rows.

    All counts are exact and stay distributed. Returns one row per input row, with its ``doc_id``. Training texts are
    not deduplicated. Null text is treated as empty, and a null condition as false. With no training rows, each byte
    costs eight bits and ``base_score`` is 0. Other columns are ignored.
    """
    if depth not in DEPTHS:
        raise ValueError(
            f"the depth must be from {DEPTHS[0]} to {DEPTHS[-1]} bytes, got {depth}"
        )
    weight = coalesce(is_training, lit(False)).cast("int").alias("weight")
    texts = docs.select("doc_id", "text", text_digest().alias("digest"), weight)
    index = stored(
        texts.withColumn("bytes", zeroifnull(octet_length("text"))).drop("text")
    )
    blocks = TextBlocks(texts, index)
    n_partitions = blocks.count

    def extract_ngrams(lowered: TextArray) -> tuple[np.ndarray, np.ndarray]:
        return extract_byte_ngrams(lowered, depth)

    def count_block(block: pa.Table) -> pa.Table:
        (words, word_counts), (ngrams, ngram_counts) = _count_keys(
            block, _split_words
        ), _count_keys(block, extract_ngrams)
        word_table = group_by_partition(
            hash_to_partition(TextArray.of(words).hashes(), n_partitions),
            keys=words,
            counts=word_counts,
        )
        ngram_table = group_by_partition(
            ngram_to_partition(ngrams.to_numpy(), n_partitions),
            grams=ngrams,
            gram_counts=ngram_counts,
        )
        return pa.concat_tables([word_table, ngram_table], promote_options="default")

    def score_block(block: pa.Table, lookups: pa.Table) -> list:
        list_columns = lookups.select(
            ["keys", "totals", "grams", "log_probabilities"]
        ).columns
        words, totals, ngrams, log_probs = (flat(column)[0] for column in list_columns)
        # Out-of-vocabulary words get index -1, which selects this trailing zero.
        totals = np.append(totals.to_numpy(), 0)
        word_sums = _sum_values_per_text(
            block,
            _split_words,
            words,
            [np.ones(len(totals), bool), totals > 0, np.log10(totals + 1)],
        )
        return [
            *word_sums,
            *_sum_values_per_text(
                block, extract_ngrams, ngrams, [log_probs.to_numpy().astype(np.float64)]
            ),
        ]

    block_counts = stored(blocks.ask(count_block, _COUNTS_SCHEMA))
    block_word_counts = block_counts.select("block", "part", "keys", "counts").dropna()
    block_ngram_counts = block_counts.select(
        "block", "part", "grams", "gram_counts"
    ).dropna(subset="grams")
    ngram_counts = stored(_aggregate_ngram_counts(block_ngram_counts))
    ngram_lookups = _lookup_ngram_log_probs(
        block_ngram_counts, compute_ngram_log_probs(ngram_counts, depth, n_partitions)
    )
    lookups = stored(
        aggregate_corpus_counts(block_word_counts, least=1).unionByName(
            ngram_lookups, allowMissingColumns=True
        )
    )
    n_train_words, n_distinct_words = _count_training_words(block_word_counts)
    release(block_counts, ngram_counts)
    text_sums = stored(blocks.conclude(lookups, score_block, _SUMS_SCHEMA))
    release(lookups)

    n_end_markers = index.agg(zeroifnull(F.sum("weight"))).first()[0]
    n_train_tokens = n_train_words + n_end_markers
    vocab_size = n_distinct_words + (n_end_markers > 0)
    n_tokens = col("n_words") + 1
    return salted_join(index, text_sums, ["digest"], ["doc_id"]).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known_words") + int(n_end_markers > 0)).alias("n_known"),
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("log_counts")
            + math.log10(n_end_markers + 1)
            - n_tokens * math.log10(n_train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (col("log_probability") / math.log(10)).alias("score"),
        (-col("log_probability") / math.log(2) / (col("bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )


def _split_words(lowered: TextArray) -> tuple[pa.Array, np.ndarray]:
    words, offsets = lowered.words()
    return words.to_arrow(), offsets


def _count_keys(
    block: pa.Table, extract_keys: KeyExtractor
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct keys in a block's texts and their counts in the training rows, which may be zero."""
    weights = block["weight"].to_numpy().astype(np.float64)
    keys = []
    counts = []
    for rows, texts in TextArray.of(block["text"]).lowered().portions(_SUB_BATCH_BYTES):
        occurrences, offsets = extract_keys(texts)
        distinct_keys, indices = factorize(occurrences)
        keys.append(distinct_keys)
        counts.append(np.bincount(indices, np.repeat(weights[rows], np.diff(offsets))))
    distinct_keys, indices = factorize(pa.concat_arrays(keys))
    return distinct_keys, np.bincount(indices, np.concatenate(counts)).astype(np.int64)


def _sum_values_per_text(
    block: pa.Table,
    extract_keys: KeyExtractor,
    keys: pa.Array,
    values: list[np.ndarray],
) -> list[np.ndarray]:
    """Look up each text's keys in every array of ``values`` (aligned with ``keys``) and sum the results per text."""
    totals = []
    for _, texts in TextArray.of(block["text"]).lowered().portions(_SUB_BATCH_BYTES):
        occurrences, offsets = extract_keys(texts)
        indices = lookup_indices(occurrences, keys)
        totals.append([segment_sums(table[indices], offsets) for table in values])
    return [np.concatenate(batch_sums) for batch_sums in zip(*totals, strict=True)]


def _aggregate_ngram_counts(block_counts: DataFrame) -> DataFrame:
    def sum_counts(partition: pa.Table) -> pa.Table:
        ngrams, indices = factorize(flat(partition["grams"])[0])
        return pa.table(
            {
                "gram": ngrams,
                "count": np.bincount(indices, flat(partition["gram_counts"])[0]).astype(
                    np.int64
                ),
            }
        )

    return block_counts.groupBy("part").applyInArrow(
        sum_counts, "gram bigint, count bigint"
    )


def _lookup_ngram_log_probs(
    block_counts: DataFrame, ngram_log_probs: DataFrame
) -> DataFrame:
    """Look up the log probabilities of each block's n-grams."""
    schema = arrow_schema(_NGRAM_LOOKUP_SCHEMA)

    def lookup_partition(requests: pa.Table, model: pa.Table) -> pa.Table:
        ngrams, offsets = flat(requests["grams"])
        log_probs = (
            model["log_probability"]
            .to_numpy()
            .astype(np.float32)[lookup_indices(ngrams, model["gram"].combine_chunks())]
        )
        return to_arrow_table(
            [
                requests["block"].combine_chunks(),
                to_list_array(ngrams, offsets),
                to_list_array(log_probs, offsets),
            ],
            schema,
        )

    grouped_requests = block_counts.drop("gram_counts").groupBy("part")
    return grouped_requests.cogroup(ngram_log_probs.groupBy("part")).applyInArrow(
        lookup_partition, _NGRAM_LOOKUP_SCHEMA
    )


def _count_training_words(block_word_counts: DataFrame) -> tuple[int, int]:
    """Return the total and distinct word counts of the training rows."""

    def count_words(partition: pa.Table) -> pa.Table:
        counts = flat(partition["counts"])[0].to_numpy()
        train_words = flat(partition["keys"])[0].filter(counts > 0)
        return pa.table(
            {"words": [counts.sum()], "kinds": [pc.count_distinct(train_words)]}
        )

    partition_counts = block_word_counts.groupBy("part").applyInArrow(
        count_words, "words bigint, kinds bigint"
    )
    return tuple(
        partition_counts.agg(
            *(zeroifnull(F.sum(name)) for name in partition_counts.columns)
        ).first()
    )
