"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits, has a tree whose
nodes at depth ``d`` are the possible ``d``-byte contexts. A node averages its own Krichevsky-Trofimov (KT) estimate
with the product of its children's probabilities. Neither depends on data order, so n-gram counts fully determine the
model. An n-gram is a byte plus its deepest context, packed as a little-endian integer with the oldest byte lowest.

The full model is never collected to the driver. Subtrees rooted at depth 2 are independent, so each is computed in the
task that holds it. Only the depth-1 nodes, at most 65,280, are collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, shiftright, xxhash64

from clickloom.llm.arrays import (
    factorize,
    mix,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
)
from clickloom.llm.blocks import hash_to_partition
from clickloom.llm.tasks import arrow_schema, to_arrow_table
from clickloom.llm.texts import TextArray

DEPTHS = range(2, 7)

# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text symbol.
_BOUNDARY = b"\xff"
_NODES_SCHEMA = "key bigint, zeros double, ones double, log_children double"
_NGRAM_PROBS_SCHEMA = "part int, gram bigint, log_probability double"


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth. A key packs a decision and a context; dropping its lowest byte gives the parent's key."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None = None

    def weighted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's weighted log probability and the posterior weight of its own KT estimate."""
        counts = self.zeros + self.ones
        log_kt = (
            _log_gamma(self.zeros + 0.5)
            + _log_gamma(self.ones + 0.5)
            - _log_gamma(counts + 1)
            - math.log(math.pi)
        )
        if self.log_children is None:
            return log_kt, np.ones(len(log_kt))
        log_total = np.logaddexp(log_kt, self.log_children)
        return log_total - math.log(2), np.exp(log_kt - log_total)

    def parents(self) -> tuple[Self, np.ndarray]:
        """Return the parent level and the index of each node's parent within it."""
        keys, parent_idx = factorize(self.key >> 8)
        totals = (
            np.bincount(parent_idx, values)
            for values in (self.zeros, self.ones, self.weighted()[0])
        )
        return type(self)(keys.to_numpy(), *totals), parent_idx

    def predict(
        self, node_idx: np.ndarray, bit: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with the child node's prediction."""
        kt_estimate = (
            np.where(bit, self.ones[node_idx], self.zeros[node_idx]) + 0.5
        ) / ((self.zeros + self.ones)[node_idx] + 1)
        weight = self.weighted()[1][node_idx]
        return weight * kt_estimate + (1 - weight) * child_prob


def extract_byte_ngrams(texts: TextArray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and per end-of-text symbol, along with each text's offsets into the n-grams."""
    padding = _BOUNDARY * depth
    joined = padding + padding.join(texts[row] for row in range(len(texts))) + _BOUNDARY
    padded = TextArray(joined, lengths_to_offsets(texts.lengths + depth))
    windows = padded.eight_bytes()[
        concat_ranges(padded.offsets[:-1], texts.lengths + 1)
    ]
    return (windows & np.uint64((1 << 8 * (depth + 1)) - 1)).view(
        np.int64
    ), lengths_to_offsets(texts.lengths + 1)


def compute_ngram_log_probs(
    counts: DataFrame, depth: int, num_partitions: int
) -> DataFrame:
    """Return the ``part`` and last byte's natural ``log_probability`` for each materialized ``(gram, count)`` row.

    Probabilities are the model's predictions after observing all counted n-grams. Counts may be zero.
    """
    context_suffix = shiftright("gram", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    subtrees = counts.withColumn(
        "shard", pmod(xxhash64(context_suffix), num_partitions)
    ).groupBy("shard")
    node_schema = arrow_schema(_NODES_SCHEMA)
    prob_schema = arrow_schema(_NGRAM_PROBS_SCHEMA)

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        depth_one_levels = [
            path[-1][0].parents()[0] for _, path in _iter_context_paths(shard, depth)
        ]
        return pa.concat_tables(
            to_arrow_table(list(vars(level).values()), node_schema)
            for level in depth_one_levels
        )

    partial_totals = subtrees.applyInArrow(aggregate_shard, _NODES_SCHEMA)
    totals = (
        partial_totals.groupBy("key")
        .sum(*node_schema.names[1:])
        .toArrow()
        .sort_by("key")
    )
    depth_one = TreeLevel(*(column.to_numpy() for column in totals.columns))
    roots, root_idx = depth_one.parents()

    def score_shard(shard: pa.Table) -> pa.Table:
        ngrams = shard["gram"].to_numpy()
        log_probability = np.zeros(len(shard))
        for bit, path in _iter_context_paths(shard, depth):
            depth_two, node_idx = path[-1]
            parent_idx = lookup_indices(depth_two.key >> 8, pa.array(depth_one.key))[
                node_idx
            ]
            probability = 0.5
            for level, node_idx in (
                *path,
                (depth_one, parent_idx),
                (roots, root_idx[parent_idx]),
            ):
                probability = level.predict(node_idx, bit, probability)
            log_probability += np.log(probability)
        return to_arrow_table(
            [ngram_to_partition(ngrams, num_partitions), ngrams, log_probability],
            prob_schema,
        )

    return subtrees.applyInArrow(score_shard, _NGRAM_PROBS_SCHEMA)


def ngram_to_partition(ngrams: np.ndarray, num_partitions: int) -> np.ndarray:
    return hash_to_partition(mix(ngrams.view(np.uint64)), num_partitions)


def _iter_context_paths(
    shard: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, list[tuple[TreeLevel, np.ndarray]]]]:
    """For each of the eight bit positions, yield every n-gram's bit and its path from the deepest level to depth 2."""
    ngrams = shard["gram"].to_numpy()
    counts = shard["count"].to_numpy()
    marked_symbol = ngrams >> 8 * depth | 256
    context = ngrams & (1 << 8 * depth) - 1
    for bit_pos in range(8):
        bit = marked_symbol >> bit_pos & 1
        keys, node_idx = factorize(marked_symbol >> bit_pos + 1 << 8 * depth | context)
        path = [
            (
                TreeLevel(
                    keys.to_numpy(),
                    np.bincount(node_idx, counts * (1 - bit)),
                    np.bincount(node_idx, counts * bit),
                ),
                node_idx,
            )
        ]
        for _ in range(depth - 2):
            level, parent_idx = path[-1][0].parents()
            path.append((level, parent_idx[path[-1][1]]))
        yield bit, path


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = factorize(values)
    return np.array([math.lgamma(value) for value in unique_values.to_pylist()])[
        inverse
    ]
