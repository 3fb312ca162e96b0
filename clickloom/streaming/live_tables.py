"""Tables maintained incrementally from an event stream using Spark's streaming aggregations.

No job sets a watermark, since late events must never be dropped. Each uses partial aggregation before the shuffle,
so a hot key (minute, user or page) reaches the state store as one row per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp

from clickloom.functions.aggregates import count_total_and_errors
from clickloom.functions.rates import exceeds_danger_threshold
from clickloom.operators import minutes
from clickloom.operators.parsing import drop_nulls
from clickloom.operators.reports import rank_pages
from clickloom.storage.commits import Delivery
from clickloom.storage.committed import CommittedTable
from clickloom.storage.keyed import KeyedTable
from clickloom.streaming.job import StreamingJob


class UpsertJob(StreamingJob):
    """An aggregation whose changed rows are upserted into ``table`` after each batch."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        self.table = self.keep(
            KeyedTable(spark, f"{work_dir}/table", self.schema, self.keys)
        )

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self.table.upsert(batch_df, delivery)


class WindowEventCounts(UpsertJob):
    """Counts events per minute and event type."""

    schema = "window_start timestamp, window_end timestamp, event_type string, n bigint"
    keys = ("window_start", "event_type")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return minutes.window_event_counts(stream_df)


class WindowUniqueUsers(UpsertJob):
    """Estimates distinct users per minute. The state is one sketch of at most 16 KB per window."""

    schema = "window_start timestamp, unique_users bigint"
    keys = ("window_start",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return minutes.window_unique_users(stream_df)


class UserTotals(UpsertJob):
    """Tracks each user's event count, error count, and first and last event time."""

    schema = "user_id string, total bigint, errors bigint, first_seen timestamp, last_seen timestamp"
    keys = ("user_id",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        time_aggs = (F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        return stream_df.groupBy("user_id").agg(*count_total_and_errors(), *time_aggs)


class ErrorAlerts(UpsertJob):
    """Flags minutes whose error rate exceeds the danger threshold. An alert is retracted if the rate recovers."""

    schema = "window_start timestamp, total bigint, errors bigint, rate double"
    keys = ("window_start",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return minutes.window_error_rate(stream_df)

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self.table.upsert(batch_df, delivery, withdraw=~exceeds_danger_threshold())


class TopPages(StreamingJob):
    """Maintains the top N pages by hit count.

    Hit counts only increase, so the new top N comes from the previous top N and the top N pages updated in the batch.
    Unchanged pages never need to be rescanned.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, work_dir: str, limit: int = 10):
        super().__init__(spark, work_dir)
        self.limit = limit
        self.table = CommittedTable(
            spark, f"{work_dir}/table", "rank_no int, page_url string, hits bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            drop_nulls(stream_df, "page_url")
            .groupBy("page_url")
            .agg(count("*").alias("hits"))
        )

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        candidates_df = rank_pages(batch_df, self.limit).unionByName(self.table.read())
        latest_hits_df = candidates_df.groupBy("page_url").agg(
            F.max("hits").alias("hits")
        )
        self.table.replace(rank_pages(latest_hits_df, self.limit), delivery)


class DistinctEvents(StreamingJob):
    """Deduplicates events, regardless of how often or how late they are retried.

    ``dropDuplicates`` would shuffle every duplicate in a retry storm to one task. Partial aggregation collapses them
    before the shuffle instead. An event is new when its first and last occurrences are in the same batch.
    """

    output_mode = "update"
    identity = (
        "user_id",
        "event_type",
        "timestamp_text",
        "session_id",
        "page_url",
        "device",
    )

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        schema = ", ".join(f"{name} string" for name in self.identity)
        self.table = self.keep(CommittedTable(spark, f"{work_dir}/table", schema))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp from the offset log, so it is stable on replay.
        timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
        return timestamped_df.groupBy(*self.identity).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("is_new")

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self.table.append(batch_df, delivery)
