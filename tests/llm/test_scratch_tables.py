"""Tests that operators retain only the scratch tables their results read from."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from clickloom.llm import jobs
from clickloom.llm.decontamination import find_benchmark_passages
from clickloom.llm.jaccard import jaccard_classes
from clickloom.llm.language import identify_language, train_language_model
from clickloom.llm.lines import deduplicate_lines
from clickloom.llm.tables import resolve_vocabulary_path
from clickloom.storage.workspace import shared_root
from tests.llm.support import corpus, generate_text


def _run_language_id(docs):
    model = train_language_model(
        docs.withColumn("lang", lit("xx")),
        resolve_vocabulary_path(jobs.PIECE_VOCABULARY),
        steps=1,
    )
    return identify_language(docs, model)


def _run_multipass_decontamination(docs):
    return find_benchmark_passages(
        docs, docs.withColumnRenamed("doc_id", "item_id"), pass_bytes=150
    )


@pytest.mark.parametrize(
    "operator",
    [
        _run_language_id,
        _run_multipass_decontamination,
        deduplicate_lines,
        jaccard_classes,
    ],
)
def test_cleans_up_unused_scratch_tables(spark, operator):
    scratch_dir = Path(shared_root(spark), "clickloom", "scratch")
    existing_tables = set(scratch_dir.glob("rows-*"))
    result_df = operator(corpus(spark, [generate_text(seed, 12) for seed in range(5)]))
    remaining_tables = {
        table.name for table in set(scratch_dir.glob("rows-*")) - existing_tables
    }
    assert remaining_tables == {
        Path(file).parent.name for file in result_df.inputFiles()
    }
