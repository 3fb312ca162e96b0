"""Predict the probability that a visit ends in a purchase, using only its first event."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from clickloom.functions.times import timestamp_literal
from clickloom.operators.visits import VISIT_KEY, filter_visit_events, with_referrer
from clickloom.storage.workspace import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
FEATURES = ("section", "referrer", "device", "event_type")
NUM_HASHED_FEATURES = 1 << 14
# L2 regularization strength, in visits: feature values seen only about this often have little effect.
PRIOR_VISITS = 2.0


def purchase_propensity(
    events: DataFrame, cutoff: datetime, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Train on events before ``cutoff`` and score the visits that start at or after it.

    The model is a logistic regression on the site section, referrer, device and type of the first event. Feature
    hashing handles unseen values without a vocabulary. Visits with identical features and labels are aggregated into
    weighted rows before training. Logs a warning if the model does not converge within ``max_iterations``.
    """
    visits = materialize(_build_visit_features(events, timestamp_literal(cutoff)))
    is_before_cutoff = col("started_at") < timestamp_literal(cutoff)
    training_data = materialize(
        visits.filter(is_before_cutoff)
        .groupBy(*FEATURES, col("purchased_by_cutoff").cast("double").alias("label"))
        .count()
    )
    label_counts = dict(training_data.groupBy("label").sum("count").collect())
    num_visits = sum(label_counts.values())
    num_conversions = label_counts.get(1.0, 0)

    visits_to_score = visits.filter(~is_before_cutoff)
    if 0 < num_conversions < num_visits:
        hasher = FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_VISITS / num_visits,
            standardization=False,
            tol=1e-5,
        )
        model = estimator.setMaxIter(max_iterations).fit(
            hasher.transform(training_data)
        )
        if model.summary.totalIterations >= max_iterations:
            log.warning(
                "the purchase model had not converged after %d iterations",
                max_iterations,
            )
        predictions = model.transform(hasher.transform(visits_to_score))
        scored = predictions.withColumn("score", vector_to_array(col("probability"))[1])
    else:
        scored = visits_to_score.withColumn(
            "score", lit((num_conversions + 1) / (num_visits + 2))
        )
    return scored.select(
        "user_id",
        "session_id",
        "started_at",
        "purchased",
        F.round("score", 6).alias("score"),
    )


def _build_visit_features(events: DataFrame, cutoff: Column) -> DataFrame:
    """Return each visit's start time, features and purchase label, both overall and as of ``cutoff``."""

    def has_purchase(condition: Column) -> Column:
        last_purchase = F.max(
            when((col("event_type") == "purchase") & condition, col("ts"))
        )
        return coalesce(last_purchase > F.min("ts"), lit(False))

    event_struct = struct(
        col("ts").alias("started_at"), "event_type", "page_url", "device", "metadata"
    )
    visits = (
        filter_visit_events(events)
        .groupBy(*VISIT_KEY)
        .agg(
            F.min(event_struct).alias("first"),
            has_purchase(lit(True)).alias("purchased"),
            has_purchase(col("ts") < cutoff).alias("purchased_by_cutoff"),
        )
    )
    visit_features = with_referrer(visits.select("*", "first.*")).withColumn(
        "section", regexp_extract("page_url", r"\A(?:\w+://[^/]*)?/?([^/?#]*)", 1)
    )
    return visit_features.select(
        *VISIT_KEY, "started_at", "purchased", "purchased_by_cutoff", *FEATURES
    )
