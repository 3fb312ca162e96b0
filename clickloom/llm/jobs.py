"""Each operator applied, with production settings, to the whole of ``<data_dir>/documents.parquet``.

The results carry digests in place of bulky values, so that two runs or two systems can be compared row by row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from clickloom.llm import bpe
from clickloom.llm.decontamination import find_benchmark_passages
from clickloom.llm.jaccard import jaccard_classes
from clickloom.llm.language import identify_language, train_language_model
from clickloom.llm.lines import deduplicate_lines
from clickloom.llm.quality import score_quality, train_quality_model
from clickloom.llm.scoring import score_documents
from clickloom.llm.tables import fold, is_in_fold, read_table, resolve_vocabulary_path
from clickloom.llm.token_files import read_token_files, write_token_files
from clickloom.storage.workspace import job_folder

TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
GOOD_SCORE_THRESHOLD = 0.3


def token_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token files, then read back each document's offset, token count and checksum."""
    output_dir = job_folder(spark, work_dir)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        resolve_vocabulary_path(TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. One of five folds is ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(
        docs.filter(fold(5) != 0),
        resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir),
    )
    return identify_language(docs, model).select(
        "doc_id", is_in_fold(5, 0).alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line in the corpus, either exactly or within one edit."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a ``benchmark`` 10-gram, and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near duplicates.

    Documents are linked if their four-word shingles have a Jaccard similarity of at least 85%. ``n_links`` is the
    number of other documents directly linked to a document, including its exact duplicates.
    """
    components = jaccard_classes(
        read_table(spark, data_dir, "documents"), width=4, percent=85, count_links=True
    )
    return components.select(
        "doc_id", "n_shingles", col("class_id").alias("component_id"), "n_links"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus. One of seven folds is ``held_out``."""
    scores = score_documents(read_table(spark, data_dir, "documents"), fold(7) != 2)
    return scores.select(
        "doc_id", is_in_fold(7, 2).alias("held_out"), *scores.columns[1:]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the ``labels`` table. One of five folds is ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(fold(5) != 0)
    )
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_in_fold(5, 0).alias("held_out"), "score", predicted
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        docs,
        resolve_vocabulary_path(TOKENIZER, tokenizer_dir),
        pack=True,
        round_trip=True,
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)
