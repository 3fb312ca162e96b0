"""PageRank and click depth over the graph of page transitions.

Both algorithms propagate values along the edges until they converge. There is no iteration limit.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, zeroifnull

from clickloom.functions.aggregates import sum_if
from clickloom.operators.parsing import drop_nulls
from clickloom.operators.skew import (
    find_hot_keys,
    salted_join,
    explode_salts,
    with_salt,
)
from clickloom.operators.visits import page_moves, filter_visit_events
from clickloom.session import with_settings
from clickloom.storage.workspace import cached, materialize, release

DAMPING = 0.85
SCORE_TOLERANCE = 1e-7
SCORE_ITERATIONS_PER_CHECK = 14
DEPTH_ITERATIONS_PER_CHECK = 6
FRONT_PAGE = "/"


def page_importance(
    events: DataFrame, damping: float = DAMPING, tolerance: float = SCORE_TOLERANCE
) -> DataFrame:
    """Compute PageRank over page transitions, weighted by transition count. The scores sum to 1.

    A dangling page distributes its score evenly over all pages. The L1 error is at most about ``tolerance``.
    """
    edges = materialize(_weighted_edges(events))
    is_self_loop = col("page_url") == col("target")
    target_page = col("target").alias("page_url")
    score = F.max("base") + damping * F.sum(col("score") * col("share"))
    score_aggs = [score.alias("score"), F.max("base").alias("base")]
    check_aggs = [
        sum_if(is_self_loop, "score").alias("before"),
        bool_or(col("departures") == 0).alias("dead_end"),
    ]
    convergence_aggs = [
        count("*"),
        F.sum("score"),
        zeroifnull(sum_if(col("dead_end"), "score")),
        F.sum(F.abs(col("score") - col("before"))),
    ]

    initial_values = {
        "score": lit(1.0),
        "before": lit(0.0),
        "dead_end": col("departures") == 0,
    }
    state = edges.filter(is_self_loop).withColumns(initial_values)
    with _prepare_edge_join(edges) as join_edges:
        while True:
            num_pages, total_score, dangling_score, delta = state.agg(
                *convergence_aggs
            ).first()
            scores = state.select(
                "page_url", (col("score") / lit(total_score)).alias("score")
            )
            if not num_pages or delta * damping / (1 - damping) <= tolerance:
                return scores
            # Updating the base score only here is enough, since any constant base gives the same normalised scores.
            scores = scores.withColumn(
                "base",
                lit((1 - damping + damping * dangling_score / total_score) / num_pages),
            )
            for _ in range(SCORE_ITERATIONS_PER_CHECK - 1):
                scores = join_edges(scores).groupBy(target_page).agg(*score_aggs)
            state, previous_state = (
                materialize(
                    join_edges(scores)
                    .groupBy(target_page)
                    .agg(*score_aggs, *check_aggs)
                ),
                state,
            )
            release(previous_state)


def page_click_depth(events: DataFrame, front_page: str = FRONT_PAGE) -> DataFrame:
    """Return the minimum number of observed transitions from the front page to each page, or null if unreachable.

    Uses breadth-first search: in each iteration, only the pages on the frontier propagate their depth.
    """
    self_loops = drop_nulls(filter_visit_events(events), "page_url").select(
        "page_url", col("page_url").alias("target")
    )
    edges = materialize(
        self_loops.union(page_moves(events).select("from_page", "to_page")).distinct()
    )
    is_self_loop = col("page_url") == col("target")
    target_page = col("target").alias("page_url")
    depth_aggs = [
        F.min(col("depth") + (~is_self_loop).cast("int")).alias("depth"),
        bool_and(~is_self_loop).alias("is_new"),
    ]

    pages = edges.filter(is_self_loop).select("page_url")
    visited = pages.filter(col("page_url") == front_page).withColumns(
        {"depth": lit(0), "is_new": lit(True)}
    )
    with _prepare_edge_join(edges) as join_edges:
        while not visited.filter("is_new").isEmpty():
            previous_visited = visited
            for _ in range(DEPTH_ITERATIONS_PER_CHECK):
                visited = (
                    join_edges(visited)
                    .filter(is_self_loop | col("is_new"))
                    .groupBy(target_page)
                    .agg(*depth_aggs)
                )
            visited = materialize(visited)
            release(previous_visited)
    return pages.join(visited.drop("is_new"), "page_url", "left")


def _weighted_edges(events: DataFrame) -> DataFrame:
    """Build edges weighted by their ``share`` of the source page's ``departures``, plus zero-weight self-loops."""
    edge_cols = (col("from_page").alias("page_url"), col("to_page").alias("target"))
    transitions = materialize(page_moves(events).groupBy(*edge_cols).count())
    endpoints = transitions.select("page_url", "count").union(
        transitions.select("target", lit(0))
    )
    pages = endpoints.groupBy("page_url").agg(F.sum("count").alias("departures"))
    edges = salted_join(transitions, pages, ["page_url"], ["target"]).select(
        "page_url",
        "target",
        "departures",
        (col("count") / col("departures")).alias("share"),
    )
    return edges.unionByName(
        pages.withColumns({"target": col("page_url"), "share": lit(0.0)})
    )


@contextmanager
def _prepare_edge_join(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins per-page state to the materialised edges on ``page_url``.

    Every page needs a self-loop to carry its state forward. The edges are partitioned once, with hot keys salted, and
    cached, so each iteration shuffles only pre-aggregated values. Callers materialise their state every few iterations
    to truncate lineage and limit recomputation after an executor is lost.
    """
    num_partitions = max(edges.rdd.getNumPartitions(), 1)
    hot_keys = materialize(find_hot_keys(edges, ["page_url"]))
    use_salt = not hot_keys.isEmpty()
    join_keys = ["page_url", "salt"] if use_salt else ["page_url"]
    partitioned_edges = (
        with_salt(edges, hot_keys, ["page_url"], ["target"]) if use_salt else edges
    ).repartition(num_partitions, *join_keys)

    def join_edges(pages: DataFrame) -> DataFrame:
        pages = explode_salts(pages, hot_keys, ["page_url"]) if use_salt else pages
        return partitioned_edges.join(pages.hint("shuffle_hash"), join_keys)

    # Every iteration has the same plan and data size, so re-planning and recompiling generated code gain nothing.
    static_plan_settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.codegen.useIdInClassName": False,
    }
    with with_settings(edges.sparkSession, static_plan_settings), cached(
        partitioned_edges
    ):
        yield join_edges
