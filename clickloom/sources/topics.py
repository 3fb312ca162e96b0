"""The message log, backed by Kafka or by one directory per topic. Both backends read and write the same columns."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.topics import DEFAULT_PREFIX, is_subscribed
from clickloom.sources.tables import stream_files

OUTGOING_RECORDS_SCHEMA = "request_id bigint, received_at timestamp, element_no int, payload string, topic string"
KAFKA_RECORDS_PER_CORE = 500_000


class TopicFolders:
    """Topics stored as ``topic=<name>`` partitions. The file sink's metadata log provides exactly-once output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            records.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        """Read the records as they were written."""
        return self.spark.read.schema(OUTGOING_RECORDS_SCHEMA).parquet(self.path)

    def subscribe(self, prefix: str = DEFAULT_PREFIX) -> DataFrame:
        """Stream the topics under ``prefix``, using the request ID as offset and the array position as partition."""
        records = stream_files(self.spark, self.path, OUTGOING_RECORDS_SCHEMA)
        return records.filter(is_subscribed("topic", prefix)).select(
            "topic",
            col("element_no").cast("bigint").alias("partition_no"),
            col("request_id").alias("record_offset"),
            col("received_at").alias("appended_at"),
            col("payload").cast("binary"),
        )


class KafkaTopics:
    """Kafka-backed topics. Requires Spark's ``spark-sql-kafka-0-10`` package, whose sink is at-least-once."""

    def __init__(
        self, spark: SparkSession, servers: str, starting_offsets: str = "earliest"
    ):
        self.spark = spark
        self.servers = servers
        self.starting_offsets = starting_offsets

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
        )

    def subscribe(self, prefix: str = DEFAULT_PREFIX) -> DataFrame:
        """Stream the topics under ``prefix``, including topics created later."""
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(prefix))
            .load()
        )

    def read_options(self, prefix: str) -> dict[str, str]:
        """Return source options that cap the micro-batch size and split large partitions into offset ranges."""
        cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribePattern": re.escape(f"{prefix}.") + ".*",
            "startingOffsets": self.starting_offsets,
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * KAFKA_RECORDS_PER_CORE),
        }


Topics = TopicFolders | KafkaTopics


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert outgoing records to the Kafka sink schema, with no key and the request ID in a header."""
    request_id = col("request_id").cast("string").cast("binary")
    header = struct(lit("request_id").alias("key"), request_id.alias("value"))
    return records.select(
        "topic",
        col("payload").cast("binary").alias("value"),
        array(header).alias("headers"),
    )


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message log schema."""
    return df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("appended_at"),
        col("value").alias("payload"),
    )
