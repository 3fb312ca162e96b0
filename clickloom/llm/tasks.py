"""Helpers for running vectorised code on a DataFrame's text columns in bounded memory."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.arrays import factorize, portions
from clickloom.llm.tables import unique_column_name
from clickloom.llm.texts import TextArray

BATCH_BYTES = 4 << 20
MEMO_KEYS = 1_000_000
MAX_CACHE_BYTES = 40 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting them to ``schema``."""
    pairs = zip(columns, schema.types, strict=True)
    arrays = [
        col.cast(dtype) if isinstance(col, pa.Array) else pa.array(col, dtype)
        for col, dtype in pairs
    ]
    return pa.record_batch(arrays, schema)


def to_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([to_record_batch(columns, schema)])


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    portion_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` without a shuffle.

    ``compute`` takes one :class:`TextArray` per input column, in chunks of whole rows of about ``portion_bytes``,
    and returns the new columns. Each task gets its own copy of ``compute``, so it may keep state between calls.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            row_sizes = sum(
                pc.binary_length(col).fill_null(0).to_numpy() for col in columns
            )
            for chunk in portions(row_sizes, portion_bytes):
                yield to_record_batch(
                    compute(*(TextArray.of(col[chunk]) for col in columns)),
                    output_schema,
                ).to_struct_array()
                # Arrow's allocator would otherwise retain its peak memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

    # Spark would inline a deterministic UDF into any filter on its result, evaluating it twice in two workers.
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(
        result_col, compute_udf.asNondeterministic()(struct(*input_cols))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def broadcast_per_worker(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object that each Python worker unpickles once and reuses, with its caches, across a job's tasks."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


class _PickledValue(bytes):
    """A payload that unpickles to the wrapped value. Broadcasts use plain pickle, which omits this package's code."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


class TextCache:
    """Caches a computed value for each distinct short text. Keys are looked up by hash, then checked for equality.

    Above ``MEMO_KEYS`` entries or ``MAX_CACHE_BYTES``, the newest half is evicted, since frequent texts appear early.
    """

    def __init__(
        self,
        compute: Callable[[TextArray], pa.Array],
        initial: tuple[TextArray, pa.Array] | None = None,
    ):
        self._compute = compute
        keys, self._values = initial or (TextArray.of(pa.array([], pa.string())), None)
        self._keys = keys.to_arrow()
        self._slots = np.argsort(keys.hashes()).astype(np.int32)
        self._hashes = keys.hashes()[self._slots]

    def __call__(self, texts: TextArray) -> tuple[pa.Array, np.ndarray]:
        """Return the values for the distinct texts and each input text's index into those values."""
        unique_texts, codes = factorize(texts.to_arrow())
        hashes = TextArray.of(unique_texts).hashes()
        hash_order = np.argsort(hashes)
        pos = np.searchsorted(self._hashes, hashes[hash_order])
        slots = np.zeros(len(unique_texts), np.int32)
        is_cached = np.zeros(len(unique_texts), bool)
        if len(self._keys):
            slots[hash_order] = self._slots.take(pos, mode="clip")
            is_cached = pc.equal(self._keys.take(slots), unique_texts).to_numpy(
                zero_copy_only=False
            )

        misses = hash_order[~is_cached[hash_order]]
        pos = pos[~is_cached[hash_order]]
        slots[misses] = len(self._keys) + np.arange(len(misses))
        new_values = self._compute(TextArray.of(unique_texts.take(misses)))
        self._values = (
            new_values
            if self._values is None
            else pa.concat_arrays([self._values, new_values])
        )
        self._keys = pa.concat_arrays([self._keys, unique_texts.take(misses)])
        self._hashes, self._slots = np.insert(
            self._hashes, pos, hashes[misses]
        ), np.insert(self._slots, pos, slots[misses])
        values = self._values.take(slots)
        if (
            len(self._keys) > MEMO_KEYS
            or self._keys.nbytes + self._values.nbytes > MAX_CACHE_BYTES
        ):
            self._keep_first(len(self._keys) // 2)
        return values, codes

    def _keep_first(self, count: int) -> None:
        self._keys, self._values = self._keys[:count], self._values[:count]
        self._hashes, self._slots = (
            self._hashes[self._slots < count],
            self._slots[self._slots < count],
        )
