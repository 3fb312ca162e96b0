"""SparkSession creation and configuration. All jobs also work with an externally created session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Enables Parquet statistics on timestamps, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the call site of every column expression makes micro-batch plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A batch of the main job generates more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "clickloom", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Master, memory and shared directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Like :func:`with_settings`, but apply only the settings that are unset in the session."""
    return with_settings(
        spark,
        {
            name: value
            for name, value in settings.items()
            if spark.conf.get(name, None) is None
        },
    )
