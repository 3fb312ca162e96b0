"""Segment users by their distribution of event types."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit

from clickloom.schemas import STANDARD_EVENT_TYPES
from clickloom.storage.workspace import materialize

log = logging.getLogger(__name__)

NUM_SEGMENTS = 5
MAX_ITERATIONS = 100
NUM_STARTS = 2
# K-means has converged once no centroid moves by more than this (0.2 percentage points).
CONVERGENCE_TOLERANCE = 0.002


def user_segments(
    events: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    event_types: Sequence[str] = STANDARD_EVENT_TYPES,
    num_starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster users by k-means on their shares of ``event_types`` and add each user's squared distance to the centroid.

    K-means can converge to a poor local optimum, so it runs ``num_starts`` times and the lowest-cost model is kept.
    Logs a warning if that model does not converge within ``max_iterations``.
    """
    total = count("*")
    type_shares = array(
        *(
            count_if(col("event_type") == event_type) / total
            for event_type in event_types
        )
    )
    users = materialize(
        events.groupBy("user_id").agg(
            total.alias("total_events"), type_shares.alias("mix")
        )
    )
    segmented_users = _assign_segments(users, num_segments, num_starts, max_iterations)

    feature_indices = range(len(event_types))
    centroid = array(*(avg(col("mix")[i]) for i in feature_indices))
    centroids = segmented_users.groupBy("segment").agg(centroid.alias("centre"))
    squared_distance = sum(
        (col("mix")[i] - col("centre")[i]) ** 2 for i in feature_indices
    )
    # The centroids are small enough to broadcast: one row per segment.
    return segmented_users.join(broadcast(centroids), "segment").select(
        "user_id", "total_events", "segment", squared_distance.alias("distance")
    )


def _assign_segments(
    users: DataFrame, num_segments: int, num_starts: int, max_iterations: int
) -> DataFrame:
    """Add a ``segment`` column. Many users share a ``mix``, so the fit uses distinct vectors weighted by count."""
    # Sort so that seeded initialization picks the same points regardless of shuffle order.
    weighted_points = materialize(
        users.groupBy("mix").count().sortWithinPartitions("mix")
    )
    # Spark's k-means fails if it is asked for more clusters than there are points.
    num_segments = min(num_segments, weighted_points.count())
    if num_segments < 2:
        return users.withColumn("segment", lit(0))
    features = array_to_vector(col("mix"))
    estimator = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        tol=CONVERGENCE_TOLERANCE,
    )
    estimator.setMaxIter(max_iterations)
    models = (
        estimator.setSeed(seed).fit(weighted_points.withColumn("features", features))
        for seed in range(num_starts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        log.warning("the segments had not settled after %d iterations", max_iterations)
    return best_model.transform(users.withColumn("features", features))
