"""Look up corpus-wide counts for each text's words or shingles without exploding to one row per occurrence.

Distinct texts are hash-partitioned into *blocks* of a few megabytes, and keys into the same number of *partitions*
(the ``part`` column). Each block pre-aggregates its key counts and sends one row of arrays to each relevant partition.
Each partition sums the counts across blocks and returns one row per block. Block and partition sizes stay constant
as the corpus grows, and even the most frequent key costs only one entry per block.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, size, xxhash64, zeroifnull

from clickloom.llm.arrays import (
    to_list_array,
    factorize,
    flat,
    lengths_to_offsets,
    segment_sums,
)
from clickloom.llm.tasks import (
    arrow_schema,
    to_record_batch,
    to_arrow_table,
    limit_arrow_batch_size,
)

BLOCK_BYTES = 8 << 20

_TEXTS_SCHEMA = "digest binary, text string, weight bigint"
_ROW_OVERHEAD_BYTES = 64
_MAX_SEEN_TEXTS = 500_000


class TextBlocks:
    """Deduplicated ``(digest, text, weight)`` rows, partitioned into blocks, with weights summed across duplicates.

    ``sizes`` holds each row's size in a ``bytes`` column and determines the number of blocks.
    """

    def __init__(self, df: DataFrame, sizes: DataFrame):
        spark = df.sparkSession
        schema = arrow_schema(_TEXTS_SCHEMA)
        limit_arrow_batch_size(spark)
        total_bytes = sizes.agg(
            zeroifnull(F.sum(zeroifnull("bytes") + _ROW_OVERHEAD_BYTES))
        ).first()[0]
        self.count = max(
            math.ceil(total_bytes / BLOCK_BYTES),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        typed_df = df.select("digest", "text", col("weight").cast("bigint"))
        self._rows = (
            typed_df.mapInArrow(
                lambda batches: _deduplicate_texts(batches, schema), _TEXTS_SCHEMA
            )
            .withColumn("block", pmod(xxhash64("digest"), self.count).cast("int"))
            .repartition("block")
            .groupBy("block", "digest")
            .agg(F.max("text").alias("text"), F.sum("weight").alias("weight"))
        )

    def ask(self, aggregate: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``aggregate`` to each block and tag the output rows with their ``block`` ID.

        ``aggregate`` returns rows built by :func:`group_by_partition`; ``schema`` declares their array columns.
        """
        schema = f"block int, part int, {schema}"
        pa_schema = arrow_schema(schema)

        def aggregate_block(block: pa.Table) -> pa.Table:
            rows = aggregate(block)
            return rows.add_column(
                0, "block", pa.repeat(block["block"][0], len(rows))
            ).cast(pa_schema)

        return self._rows.groupBy("block").applyInArrow(aggregate_block, schema)

    def conclude(
        self,
        lookups: DataFrame,
        compute: Callable[[pa.Table, pa.Table], Sequence],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its lookup results and return one row per ``digest``.

        ``compute`` takes a block and its lookup results, and returns the remaining columns.
        """
        schema = f"digest binary, {schema}"
        pa_schema = arrow_schema(schema)

        def finalize_block(block: pa.Table, block_lookups: pa.Table) -> pa.Table:
            return to_arrow_table(
                [block["digest"].combine_chunks(), *compute(block, block_lookups)],
                pa_schema,
            )

        return (
            self._rows.groupBy("block")
            .cogroup(lookups.groupBy("block"))
            .applyInArrow(finalize_block, schema)
        )


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_partitions) >> 32).view(np.int64)


def group_by_partition(part: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return one row per distinct ``part``, with each column's values collected into an array."""
    order = np.argsort(
        part.astype(np.min_scalar_type(part.max(initial=0))), kind="stable"
    )
    offsets = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(part))
    list_columns = {
        name: to_list_array(column.take(order), offsets)
        for name, column in columns.items()
    }
    return pa.table({"part": part[order[offsets[:-1]]], **list_columns})


def aggregate_corpus_counts(block_counts: DataFrame, least: int) -> DataFrame:
    """Compute corpus-wide ``totals`` for ``(block, part, keys, counts)`` rows, keeping keys with total >= ``least``."""
    schema = f"block int, part int, keys {block_counts.schema['keys'].dataType.simpleString()}, totals array<bigint>"
    pa_schema = arrow_schema(schema)

    def sum_counts(part: pa.Table) -> pa.Table:
        keys, offsets = flat(part["keys"])
        _, key_indices = factorize(keys)
        totals = np.bincount(key_indices, flat(part["counts"])[0].to_numpy()).astype(
            np.int64
        )[key_indices]
        is_frequent = totals >= least
        offsets = lengths_to_offsets(segment_sums(is_frequent, offsets))
        id_cols = (part[name].combine_chunks() for name in ("block", "part"))
        return to_arrow_table(
            [
                *id_cols,
                to_list_array(keys.filter(is_frequent), offsets),
                to_list_array(totals[is_frequent], offsets),
            ],
            pa_schema,
        )

    non_empty_df = block_counts.filter(size("keys") > 0)
    return (
        non_empty_df.groupBy("part")
        .applyInArrow(sum_counts, schema)
        .filter(size("keys") > 0)
    )


def _deduplicate_texts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Emit the first occurrence of each text, then the summed weight of its duplicates in a row with null text."""
    pending_weights: dict[bytes, int] = {}

    def flush_weights() -> pa.RecordBatch:
        weights = {
            digest: weight for digest, weight in pending_weights.items() if weight
        }
        pending_weights.clear()
        return to_record_batch(
            [list(weights), [None] * len(weights), list(weights.values())], schema
        )

    for batch in batches:
        is_first = []
        for digest, weight in zip(
            batch["digest"].to_pylist(), batch["weight"].to_pylist(), strict=True
        ):
            is_first.append(digest not in pending_weights)
            pending_weights[digest] = (
                0 if is_first[-1] else pending_weights[digest] + weight
            )
        yield to_record_batch(batch.filter(is_first).columns, schema)
        if len(pending_weights) > _MAX_SEEN_TEXTS:
            yield flush_weights()
    yield flush_weights()
