"""Clickstream analytics on Spark: ingestion, live counters, dashboard reports and archive analysis."""

__version__ = "0.1.0"
