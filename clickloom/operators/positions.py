"""Track consumed log offsets so that a job can resume from a store restored without its checkpoint.

The last consumed offset is recorded for each topic partition. Batches may consume records out of offset order, so
any unconsumed record before that offset is also recorded, as pending.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from clickloom.operators.parsing import RECORD_KEY
from clickloom.operators.skew import is_broadcastable, lookup_join
from clickloom.schemas import RECORD_KEY_SCHEMA
from clickloom.storage.workspace import materialize

POSITIONS_SCHEMA = f"{RECORD_KEY_SCHEMA}, is_pending boolean"

_TOPIC_PARTITION_KEY = ["topic", "partition_no"]


def get_consumed_positions(records_df: DataFrame) -> DataFrame:
    """Return the last consumed and pending offsets, treating records flagged ``is_taken`` as consumed."""
    last_offsets_df = materialize(
        records_df.filter("is_taken")
        .groupBy(_TOPIC_PARTITION_KEY)
        .agg(F.max("record_offset").alias("last_offset"))
    )
    unconsumed_df = lookup_join(
        records_df.filter(~col("is_taken")),
        last_offsets_df,
        _TOPIC_PARTITION_KEY,
        ["record_offset"],
    )
    pending_df = unconsumed_df.filter(col("record_offset") < col("last_offset"))
    return pending_df.select(*RECORD_KEY, lit(True).alias("is_pending")).union(
        last_offsets_df.select("*", lit(False))
    )


def filter_unconsumed(records_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to the records not yet consumed according to ``positions_df``."""
    last_offsets_df = positions_df.filter(~col("is_pending")).select(
        *_TOPIC_PARTITION_KEY, col("record_offset").alias("last_offset")
    )
    joined_df = records_df
    for lookup_df, keys in (
        (last_offsets_df, _TOPIC_PARTITION_KEY),
        (positions_df.filter("is_pending"), list(RECORD_KEY)),
    ):
        joined_df = joined_df.join(
            broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df,
            keys,
            "left",
        )
    is_unconsumed = coalesce(
        "is_pending", col("record_offset") > col("last_offset"), lit(True)
    )
    return joined_df.filter(is_unconsumed).select(*records_df.columns)
