"""Recommend unvisited pages that a user is likely to visit.

A user's *signature* is their page with the highest TF-IDF-style weight: one they visit often that is neither very
common nor very rare. Users with the same signature form a group. A page's score is the fraction of the group that
visited it, smoothed toward its global popularity, which matters most for small groups. This gives each user's exact
top N candidates without generating page pairs or cross joining users and pages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    xxhash64,
)

from clickloom.functions.times import timestamp_literal
from clickloom.operators.ordering import with_row_number, top_n
from clickloom.operators.parsing import drop_nulls
from clickloom.operators.skew import salted_join
from clickloom.storage.workspace import materialize

NUM_RECOMMENDATIONS = 10
# Pages with fewer than about this many users are down-weighted as signatures.
SIGNATURE_USERS = 100
# Smoothing strength: the global prior counts as this many extra members of each group.
PRIOR_USERS = 20

_GLOBAL_LIST_ID = 0
_RANKS_PER_ROW = 4_096


def page_recommendations(
    events: DataFrame, cutoff: datetime, limit: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``limit`` unvisited pages for each user, based on events before ``cutoff``."""
    history = drop_nulls(events, "page_url").filter(
        col("ts") < timestamp_literal(cutoff)
    )
    user_pages = materialize(
        history.groupBy("user_id", "page_url").agg(count("*").alias("hits"))
    )
    num_users = user_pages.agg(count_distinct("user_id")).first()[0]
    pages = materialize(user_pages.groupBy("page_url").agg(count("*").alias("users")))

    users = materialize(_assign_user_groups(user_pages, pages, num_users))
    ranked = with_row_number(
        _compute_score_numerators(user_pages, users, pages, num_users),
        [desc("score"), "page_url"],
        "place",
        ["list"],
    )

    # Each user has `seen` pages to exclude, so only the top `seen + limit` ranks of each list are needed. A page
    # that the group never visited appears only in the global list and is scored on the prior alone.
    candidate_ranks = _explode_ranks(
        users.withColumn("list", explode(array("group", lit(_GLOBAL_LIST_ID)))),
        col("seen") + limit,
    )
    scored_pages = salted_join(
        candidate_ranks, ranked, ["list", "place"], ["user_id"], may_broadcast=False
    ).select(
        "user_id",
        "page_url",
        (col("score") / (col("members") + PRIOR_USERS)).alias("score"),
    )
    candidates = (
        scored_pages.unionByName(user_pages, allowMissingColumns=True)
        .groupBy("user_id", "page_url")
        .agg(F.max("score").alias("score"), F.max("hits").alias("hits"))
        .filter(col("hits").isNull())
    )
    recommendations = top_n(candidates, [desc("score"), "page_url"], limit, ["user_id"])
    return recommendations.select("user_id", "rank_no", "page_url", "score")


def _assign_user_groups(
    user_pages: DataFrame, pages: DataFrame, num_users: int
) -> DataFrame:
    """Return each user's ``group``, group size (``members``) and number of visited pages (``seen``)."""
    idf = log(num_users / col("users"))
    signature_weight = (
        log1p("hits") * idf * col("users") / (col("users") + SIGNATURE_USERS)
    )
    # Set the low bit of the signature's hash so it never collides with the global list ID.
    group_id = xxhash64(
        F.max(struct(signature_weight, "page_url"))["page_url"]
    ).bitwiseOR(1)
    users = materialize(
        salted_join(user_pages, pages, ["page_url"], ["user_id"])
        .groupBy("user_id")
        .agg(group_id.alias("group"), count("*").alias("seen"))
    )
    return salted_join(
        users,
        users.groupBy("group").agg(count("*").alias("members")),
        ["group"],
        ["user_id"],
    )


def _compute_score_numerators(
    user_pages: DataFrame, users: DataFrame, pages: DataFrame, num_users: int
) -> DataFrame:
    """Compute each page's score numerator for the global ``list`` and for each group that visited the page."""
    priors = pages.select(
        "page_url", (col("users") * PRIOR_USERS / num_users).alias("score")
    )
    group_counts = materialize(
        salted_join(user_pages, users, ["user_id"], ["page_url"])
        .groupBy(col("group").alias("list"), "page_url")
        .count()
    )
    group_scores = salted_join(group_counts, priors, ["page_url"], ["list"]).select(
        "list", "page_url", (col("count") + col("score")).alias("score")
    )
    return group_scores.unionByName(priors.withColumn("list", lit(_GLOBAL_LIST_ID)))


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Repeat each row for every ``place`` from 1 to ``max_rank``, repartitioning by chunk to avoid skew from crawlers."""
    chunk_starts = explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    chunks = df.withColumn("place", chunk_starts).repartition("user_id", "place")
    chunk_end = least(col("place") + _RANKS_PER_ROW - 1, max_rank)
    return chunks.withColumn("place", explode(sequence("place", chunk_end)))
