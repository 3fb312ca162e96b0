"""Connected components of the links between texts, computed by sharded graph contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, xxhash64

from clickloom.llm.arrays import lookup_indices
from clickloom.llm.tables import stored
from clickloom.llm.tasks import arrow_schema, to_arrow_table
from clickloom.operators.skew import salted_join
from clickloom.storage.workspace import release

LINKS_PER_SHARD = 250_000

_LABELS_SCHEMA = "digest binary, component binary"


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node in the materialized ``(digest, other)`` links with the minimum digest of its ``component``.

    Links are hash-partitioned, which spreads high-degree nodes across shards. Each shard computes local components,
    and each node takes its minimum label over all shards. Conflicting labels form a smaller graph that is solved
    recursively. Digests are random, so even a path graph shrinks by a constant factor per round.
    """
    schema = arrow_schema(_LABELS_SCHEMA)
    num_shards = max(math.ceil(links.count() / LINKS_PER_SHARD), 1)

    def label_shard(shard: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays([*shard["digest"].chunks, *shard["other"].chunks])
        nodes = endpoints.unique().sort()
        return to_arrow_table(
            [
                nodes,
                nodes.take(
                    find_min_reachable_nodes(
                        *lookup_indices(endpoints, nodes).reshape(2, -1), len(nodes)
                    )
                ),
            ],
            schema,
        )

    sharded_links = links.withColumn(
        "shard", pmod(xxhash64("digest", "other"), num_shards)
    )
    local_labels = stored(
        sharded_links.groupBy("shard").applyInArrow(label_shard, _LABELS_SCHEMA)
    )
    if num_shards == 1:
        return local_labels
    min_labels = stored(
        local_labels.groupBy("digest").agg(F.min("component").alias("name"))
    )
    conflicts = local_labels.join(min_labels, "digest").filter(
        col("component") != col("name")
    )
    contracted_links = stored(
        conflicts.select(
            col("component").alias("digest"), col("name").alias("other")
        ).distinct()
    )
    resolved_labels = connected_components(contracted_links)
    relabeled = salted_join(
        min_labels,
        resolved_labels.withColumnRenamed("digest", "name"),
        ["name"],
        ["digest"],
        "left",
    )
    labels = stored(
        relabeled.select("digest", coalesce("component", "name").alias("component"))
    )
    release(local_labels, min_labels, contracted_links, resolved_labels)
    return labels


def find_min_reachable_nodes(
    one: np.ndarray, other: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node index reachable from each node over the undirected links ``(one[i], other[i])``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[one] != root[other]).any():
        one = root[one[roots_differ]]
        other = root[other[roots_differ]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    return root
