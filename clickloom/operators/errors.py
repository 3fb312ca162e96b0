"""Error hotspot and incident detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from clickloom.functions.aggregates import sum_columns, count_total_and_errors
from clickloom.functions.rates import (
    error_rate,
    error_severity,
    exceeds_danger_threshold,
    is_error,
)
from clickloom.functions.times import DAY, MINUTE, tumbling_window_index
from clickloom.operators.minutes import window_error_rate
from clickloom.operators.ordering import with_running_aggregates
from clickloom.operators.parsing import drop_nulls, with_minute_window
from clickloom.operators.skew import lookup_join
from clickloom.storage.workspace import materialize


def error_hotspots(events: DataFrame) -> DataFrame:
    """Compute the error rate, severity and exact number of affected users for each page and device."""
    affected_users = count_distinct(when(is_error(), col("user_id"))).alias(
        "affected_users"
    )
    counts = (
        drop_nulls(events, "page_url", "device")
        .groupBy("page_url", "device")
        .agg(*count_total_and_errors(), affected_users)
    )
    return counts.withColumn("rate", error_rate()).withColumn(
        "severity", error_severity()
    )


def error_incidents(events: DataFrame) -> DataFrame:
    """Group consecutive minutes whose error rate exceeds the danger threshold into incidents.

    Each incident includes its event and error counts, number of affected users and the page with the most errors.
    """
    high_error_minutes = materialize(
        window_error_rate(events).filter(exceeds_danger_threshold())
    )
    numbered_minutes = with_running_aggregates(
        high_error_minutes,
        tumbling_window_index("window_start", DAY),
        ["window_start"],
        {"place": lit(1)},
    )
    # Gaps and islands: minute index minus row number is constant for consecutive minutes, so it is the incident ID.
    incident_minutes = materialize(
        numbered_minutes.withColumn(
            "incident", tumbling_window_index("window_start", MINUTE) - col("place")
        )
    )

    incident_stats = incident_minutes.groupBy("incident").agg(
        F.min("window_start").alias("first_minute"),
        F.max("window_start").alias("last_minute"),
        *sum_columns("total", "errors"),
        F.max("rate").alias("peak_rate"),
    )
    page_sort_key = when(col("page_url").isNotNull(), struct(-col("n"), "page_url"))
    errors = with_minute_window(events.filter(is_error()))
    incident_impact = (
        lookup_join(
            errors,
            incident_minutes.select("window_start", "incident"),
            ["window_start"],
            ["user_id", "ts"],
        )
        .groupingSets(
            [("incident", "user_id"), ("incident", "page_url")],
            "incident",
            "user_id",
            "page_url",
        )
        .agg(count("*").alias("n"))
        .groupBy("incident")
        .agg(
            count("user_id").alias("affected_users"),
            F.min(page_sort_key)["page_url"].alias("worst_page"),
        )
    )
    return incident_stats.join(incident_impact, "incident").drop("incident")
