"""Read and write a corpus as compressed token id files that give a trainer random access to any document::

    folder/tokens-000000-<attempt>.zst    documents sorted by id, in the format of :mod:`clickloom.llm.seekable`
    folder/manifest/                      Parquet, one row per file

Executors read and write the files directly, so the folder must be on a shared file system that PyArrow can open.
Each task attempt writes to a unique file name, and the manifest, which Spark commits last, lists only successful
attempts. Readers therefore ignore any partial files left by a lost executor.
"""

import os
import re
from collections.abc import Collection, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from clickloom.llm.arrays import lengths_to_offsets, lookup_indices, portions
from clickloom.llm.seekable import SeekableReader, SeekableWriter, checksum
from clickloom.llm.tables import with_id_range
from clickloom.llm.tasks import (
    BATCH_BYTES,
    arrow_schema,
    to_record_batch,
    broadcast_per_worker,
    with_computed_columns,
)
from clickloom.llm.texts import TextArray
from clickloom.llm.tokenizer import BatchTokenizer, pack_token_ids

_FRAMES_SCHEMA = "frame binary, n_tokens bigint, checksum bigint"
_FILES_SCHEMA = "file_no int, name string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    files: int | None = None,
    zstd_level: int = 3,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write about ``files`` files and return the manifest.

    Frames are compressed map-side, so only compressed ids are shuffled. A null or empty text is encoded as just
    ``end_id``. All rows are written, including duplicates, sorted by ``doc_id`` (nulls first) and then by frame
    bytes. An empty corpus produces an empty manifest. Fails if the folder already contains a manifest.
    """
    tokenizer = BatchTokenizer(tokenizer_path)
    id_width = 2 if max(tokenizer.size - 1, end_id) < 1 << 16 else 4
    end_bytes = end_id.to_bytes(id_width, "little")
    manifest_schema = arrow_schema(_FILES_SCHEMA)
    broadcast_tokenizer = broadcast_per_worker(docs.sparkSession, tokenizer)

    def encode_frames(texts: TextArray) -> list:
        ids = pack_token_ids(broadcast_tokenizer.value.encode(texts), id_width)
        payloads = [ids[row] + end_bytes for row in range(len(ids))]
        frames = list(map(zstandard.ZstdCompressor(zstd_level).compress, payloads))
        return [frames, ids.lengths // id_width + 1, list(map(checksum, payloads))]

    def write_file(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_no, (file_system, path) = key[0].as_py(), _resolve_filesystem(folder)
        name, first_id, last_id = (
            f"tokens-{file_no:06d}-{uuid4().hex[:12]}.zst",
            None,
            None,
        )
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=BATCH_BYTES
        ) as sink:
            writer = SeekableWriter(sink, id_width)
            for row in (row for batch in batches for row in batch.to_pylist()):
                writer.add(
                    row["doc_id"], row["frame"], row["n_tokens"], row["checksum"]
                )
                first_id, last_id = (
                    row["doc_id"] if first_id is None else first_id
                ), row["doc_id"]
            writer.finish()
        yield to_record_batch(
            [
                [value]
                for value in (
                    file_no,
                    name,
                    first_id,
                    last_id,
                    writer.documents,
                    writer.tokens,
                )
            ],
            manifest_schema,
        )

    bucketed_docs = with_id_range(docs.select("doc_id", "text"), "file_no", files)
    frames = with_computed_columns(bucketed_docs, encode_frames, _FRAMES_SCHEMA).drop(
        "text"
    )
    sorted_frames = frames.repartition("file_no").sortWithinPartitions(
        "file_no", "doc_id", "frame"
    )
    manifest = sorted_frames.groupBy("file_no").applyInArrow(write_file, _FILES_SCHEMA)
    # This window has a single partition, but it processes only one row per file.
    earlier_files = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    manifest.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(earlier_files))
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_FILES_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the documents in ``folder`` as ``(doc_id, start, n_tokens, ids)``, optionally filtered to ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit integers.
    Files whose id range contains no requested id are skipped. A frame checksum mismatch fails the job.
    """
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        for entry in (
            entry
            for batch in batches
            for entry in batch.to_pylist()
            if _may_contain_ids(entry, requested_ids)
        ):
            with file_system.open_input_file(f"{path}/{entry['name']}") as source:
                reader = SeekableReader(source)
                starts = entry["start"] + lengths_to_offsets(reader.token_counts)
                selected_rows = np.arange(len(reader.doc_ids))
                if requested_ids is not None:
                    selected_rows = selected_rows[
                        lookup_indices(reader.doc_ids, pa.array(requested_ids)) >= 0
                    ]
                for chunk in portions(
                    4 * reader.token_counts[selected_rows], BATCH_BYTES
                ):
                    rows = selected_rows[chunk]
                    ids = [reader.ids(row).astype("<u4").tobytes() for row in rows]
                    yield to_record_batch(
                        [
                            reader.doc_ids.take(rows),
                            starts[rows],
                            reader.token_counts[rows],
                            ids,
                        ],
                        schema,
                    )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        read_manifest(spark, folder)
        .repartition(num_partitions)
        .mapInArrow(read_files, _DOCUMENTS_SCHEMA)
    )


def _may_contain_ids(entry: dict, requested_ids: np.ndarray | None) -> bool:
    if requested_ids is None:
        return True
    first_id = entry["first_doc_id"]
    last_id = entry["last_doc_id"]
    return (
        last_id is not None
        and ((first_id <= requested_ids) & (requested_ids <= last_id)).any()
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for ``folder``, mapping Hadoop's s3a and s3n schemes to s3."""
    return FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", folder)
        if ":/" in folder
        else os.path.abspath(folder)
    )
