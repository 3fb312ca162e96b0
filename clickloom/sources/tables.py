"""Readers for the input tables: each is a file or directory at ``<data_dir>/<name>.parquet`` with a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom import schemas
from clickloom.storage.folders import Folder

SCHEMAS = {
    "archived_events": schemas.EVENTS_SCHEMA,
    "topic_records": schemas.TOPIC_RECORDS_SCHEMA,
    "micro_batches": schemas.MICRO_BATCHES_SCHEMA,
    "ingest_requests": schemas.INGEST_REQUESTS_SCHEMA,
    "stored_counters": schemas.COUNTER_ENTRIES_SCHEMA,
    "stored_snapshots": schemas.SNAPSHOTS_SCHEMA,
    "dashboard_calls": schemas.DASHBOARD_CALLS_SCHEMA,
}

BATCH_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON strings, repartitioning if it has few splits, as parsing costs far more than a shuffle."""
    df = read_table(spark, data_dir, name)
    return _ensure_parallelism(df, df)


def archived_events(
    spark: SparkSession, data_dir: str, for_parsing: bool = False
) -> DataFrame:
    """Read archived events with a non-null ``user_id`` and ``event_type``. Retries are not deduplicated."""
    df = (read_for_parsing if for_parsing else read_table)(
        spark, data_dir, "archived_events"
    )
    return df.filter(col("user_id").isNotNull() & col("event_type").isNotNull())


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    return stream_files(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files as a stream, processing any backlog in micro-batches sized to the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    parent, slash, name = path.rpartition("/")
    source_path = (
        f"{parent}{slash}{{{name}}}" if Folder(spark, path).is_file() else path
    )
    return _ensure_parallelism(
        reader.parquet(source_path), spark.read.schema(schema).parquet(path)
    )


def _ensure_parallelism(df: DataFrame, files: DataFrame) -> DataFrame:
    """Repartition ``df`` only if ``files`` has too few partitions to use half of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if files.rdd.getNumPartitions() * 2 < cores else df
