"""Tests for token files: round trips, file format and selective reads."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from clickloom.llm import jobs
from clickloom.llm.seekable import CorruptFileError, SeekableReader
from clickloom.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

ROWS = [
    (7 * index % 31 - 3, text)
    for index, text in enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(n, 50) for n in range(20))]
    )
]


def _ids(tokenizer_path, texts, end_id=2):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def _read(spark, token_dir, doc_ids=None):
    rows = sorted(
        collect_dicts(read_token_files(spark, str(token_dir), doc_ids)),
        key=lambda row: row["start"],
    )
    return [
        (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in rows
    ]


@pytest.fixture(scope="module")
def folder(spark, word_tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    write_token_files(
        with_conflicting_columns(corpus(spark, ROWS)),
        str(path),
        word_tokenizer,
        end_id=2,
        files=4,
    )
    return path


@pytest.fixture(scope="module")
def expected(word_tokenizer):
    doc_ids, texts = zip(*sorted(ROWS), strict=True)
    token_ids = _ids(word_tokenizer, texts)
    return list(
        zip(
            doc_ids, accumulate(map(len, token_ids), initial=0), token_ids, strict=False
        )
    )


def test_round_trip_orders_documents_by_id(spark, folder, expected):
    assert len(list(folder.glob("*.zst"))) == 4
    assert _read(spark, folder) == expected


def test_standard_zstd_decompressor_reads_raw_token_ids(folder, expected):
    compressed = io.BytesIO(
        b"".join(path.read_bytes() for path in sorted(folder.glob("*.zst")))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for _, _, token_ids in expected for token in token_ids
    ]


def test_filtered_read_preserves_start_offsets(spark, folder, expected):
    assert _read(spark, folder, [4, 20, 999]) == [
        row for row in expected if row[0] in (4, 20)
    ]
    assert _read(spark, folder, []) == []


def test_corruption_is_detected_and_isolated_to_its_frame(folder, expected):
    # Flip a bit to simulate corruption.
    content = bytearray(sorted(folder.glob("*.zst"))[0].read_bytes())
    content[9] ^= 1
    reader = SeekableReader(pa.BufferReader(bytes(content)))
    assert reader.ids(1).tolist() == expected[1][2]
    with pytest.raises(CorruptFileError, match="frame 0 fails its checksum"):
        reader.ids(0)
    for truncated in (bytes(content[:-1]), b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(pa.BufferReader(truncated))


def test_handles_null_and_duplicate_doc_ids_32_bit_tokens_and_orphan_files(
    spark, byte_tokenizer, tmp_path
):
    rows = [(None, "no id"), (1, "twice"), (1, "twice"), (2, generate_text(0, 100_000))]
    write_token_files(
        corpus(spark, rows[::-1]), tmp_path.as_uri(), byte_tokenizer, end_id=70_000
    )
    (tmp_path / "tokens-000000-lost.zst").write_bytes(b"half a file")
    result = _read(spark, tmp_path)
    assert [doc_id for doc_id, _, _ in result] == [None, 1, 1, 2]
    assert [token_ids for _, _, token_ids in result] == _ids(
        byte_tokenizer, [text for _, text in rows], 70_000
    )


def test_empty_corpus_writes_no_token_files_and_overwrite_is_rejected(
    spark, word_tokenizer, tmp_path
):
    assert (
        write_token_files(corpus(spark, []), str(tmp_path), word_tokenizer, 2).count()
        == 0
    )
    assert _read(spark, tmp_path) == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(corpus(spark, ["more"]), str(tmp_path), word_tokenizer, 2)


def test_token_files_job_on_sample_corpus(
    spark, sample_dir, sample_docs, word_tokenizer
):
    token_ids = _ids(
        word_tokenizer, [sample_docs[doc_id]["text"] for doc_id in sorted(sample_docs)]
    )
    checksums = (zlib.crc32(np.array(row, "<u4").tobytes()) for row in token_ids)
    expected_rows = zip(
        sorted(sample_docs),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
        strict=False,
    )
    assert sorted(collect_tuples(jobs.token_files(spark, sample_dir))) == list(
        expected_rows
    )
