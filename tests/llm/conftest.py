"""Shared fixtures for the corpus tests."""

import pytest

from clickloom.llm.tables import read_table, resolve_vocabulary_path


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    """Return the sample documents as dicts, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in read_table(spark, sample_dir, "documents").toArrow().to_pylist()
    }
