"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but the last
preserve the columns of ``docs``. Every stage returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from clickloom.llm import bpe
from clickloom.llm.decontamination import find_benchmark_passages
from clickloom.llm.jaccard import jaccard_classes
from clickloom.llm.jobs import PIECE_VOCABULARY, TOKENIZER
from clickloom.llm.language import identify_language, train_language_model
from clickloom.llm.lines import deduplicate_lines
from clickloom.llm.similarity import select_cluster_representatives
from clickloom.llm.tables import (
    fold,
    read_table,
    restore_original_rows,
    pack_original_rows,
    load_or_materialize,
    resolve_vocabulary_path,
)
from clickloom.storage.workspace import materialize, release

MIN_LANGUAGE_SCORE = 0.5
# Set below the random-text baseline of 0 so that short texts containing an unusual name or address are kept.
MIN_LANGUAGE_FIT = -1.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE`` for every language.

    Also drop texts that fit a random-text baseline far better than any language, such as gibberish and unrelated
    languages. The model is trained on the ``lang`` labels in four of five folds. If those folds have no labels, only
    null texts and texts without letters are dropped.
    """
    model = train_language_model(
        docs.filter(fold(5) != 0), resolve_vocabulary_path(PIECE_VOCABULARY)
    )
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(pack_original_rows(docs), model, with_fit=True)
    return restore_original_rows(
        scored_df.filter(
            (col("score") >= MIN_LANGUAGE_SCORE) & (col("fit") >= MIN_LANGUAGE_FIT)
        )
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 1, keeping the first occurrence, and recompute ``n_chars``.

    Documents with every line removed are dropped. Null and blank texts have no lines and are kept. Rows with the same
    ID and text are kept or dropped together.
    """
    deduplicated_df = deduplicate_lines(pack_original_rows(docs)).filter(
        "n_removed < n_lines OR n_lines = 0"
    )
    return restore_original_rows(
        deduplicated_df, text=col("text"), n_chars=length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the lowest ID in each cluster.

    Null texts and texts without words match nothing and are kept. Rows with the same ID and text are deduplicated.
    """
    return select_cluster_representatives(docs, jaccard_classes(docs))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a whole shorter item. Keep null texts."""
    flagged_df = find_benchmark_passages(
        pack_original_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return restore_original_rows(flagged_df.filter(~col("contaminated")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document as ``(doc_id, n_tokens, ids)`` plus ``decoded``. Null or empty text has no token IDs."""
    return bpe.encode(
        docs.select("doc_id", "text"),
        resolve_vocabulary_path(TOKENIZER),
        round_trip=True,
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet for the next to read.

    By default, each output stays in the shared directory until the next one is written. With a ``work_dir``, which
    must be dedicated to this corpus, all outputs are kept there and an interrupted run resumes after its last
    completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        input_df = docs
        docs = (
            load_or_materialize(spark, work_dir, name, run_stage)
            if work_dir
            else materialize(run_stage())
        )
        release(input_df)
    return docs
