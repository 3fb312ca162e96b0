"""Identity resolution: group user IDs that are linked by shared sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    lit,
    log2,
    nullif,
    struct,
    xxhash64,
)

from clickloom.operators import skew
from clickloom.operators.parsing import drop_nulls
from clickloom.storage.workspace import materialize, release


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Return each user's group size and group ID, which is the smallest user ID in the group.

    Users are linked only to the smallest user ID in their session, so a large session forms a star, not a clique.
    """
    user_sessions = materialize(
        events.select(
            "user_id", nullif("session_id", lit("")).alias("session_id")
        ).distinct()
    )
    session_members = drop_nulls(user_sessions, "session_id")
    sessions = session_members.groupBy("session_id").agg(
        F.min("user_id").alias("target"), count("*").alias("users")
    )
    links = skew.salted_join(
        session_members, sessions.filter(col("users") > 1), ["session_id"], ["user_id"]
    )

    components = materialize(
        connected_components(links.select(col("user_id").alias("node"), "target"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_users = skew.salted_join(
        components, groups, ["component"], ["node"]
    ).withColumnRenamed("node", "user_id")
    all_users = (
        user_sessions.select("user_id").distinct().join(linked_users, "user_id", "left")
    )
    return all_users.select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of an undirected ``(node, target)`` edge list with its ``component``. Self-loops are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node picks the highest-priority node among
    itself and its neighbours as its representative, and the relabelled edges form the next, smaller graph. High-degree
    nodes take priority, so a star contracts in one iteration. A reseeded hash breaks ties, so a chain roughly halves
    in each iteration.
    """
    reversed_edge = struct(col("target").alias("node"), col("node").alias("target"))
    both_directions = array(struct("node", "target"), reversed_edge)
    is_not_self_loop = col("node") != col("target")
    edges = materialize(
        links.filter(is_not_self_loop).select(inline(both_directions)).distinct()
    )

    contractions = []
    while max_degree := edges.groupBy("node").count().agg(F.max("count")).first()[0]:
        has_hot_keys = max_degree > skew.ROWS_PER_SALT
        representatives = materialize(
            _select_representatives(edges, has_hot_keys, seed=len(contractions))
        )
        contractions.append((representatives, has_hot_keys))
        previous_edges = edges
        # The edges are symmetric, so two passes of relabelling one endpoint and swapping the two relabel both.
        for _ in range(2):
            swapped_cols = (col("target").alias("node"), col("name").alias("target"))
            edges = (
                _join_with_optional_salt(
                    edges, representatives, "node", "target", has_hot_keys
                )
                .select(*swapped_cols)
                .distinct()
            )
        edges = materialize(edges.filter(is_not_self_loop))
        release(previous_edges)

    # A representative missing from the next graph marks a complete component. IDs recur, so prefix the iteration.
    labels = edges.select("node", col("node").alias("component"))
    for iteration, (representatives, has_hot_keys) in reversed(
        list(enumerate(contractions))
    ):
        labelled = _join_with_optional_salt(
            representatives,
            labels.withColumnRenamed("node", "name"),
            "name",
            "node",
            has_hot_keys,
            "left",
        )
        component = coalesce("component", concat(lit(f"{iteration}:"), "name"))
        labels = labelled.select("node", component.alias("component"))
    return labels


def _select_representatives(
    edges: DataFrame, has_hot_keys: bool, seed: int
) -> DataFrame:
    priority = struct(floor(log2("count")), xxhash64(lit(seed), "node"), "node").alias(
        "standing"
    )
    node_priorities = edges.groupBy("node").count().select("node", priority)
    neighbour_priorities = _join_with_optional_salt(
        edges, node_priorities, "node", "target", has_hot_keys
    ).select("target", "standing")
    return (
        node_priorities.union(neighbour_priorities)
        .groupBy("node")
        .agg(F.max("standing")["node"].alias("name"))
    )


def _join_with_optional_salt(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: str,
    use_salt: bool,
    how: str = "inner",
) -> DataFrame:
    return (
        skew.salted_join(df, lookup, [join_key], [salt_by], how)
        if use_salt
        else df.join(lookup, join_key, how)
    )
