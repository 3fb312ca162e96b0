"""Parse raw message log payloads into events. Works on batch and streaming DataFrames without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get_json_object,
    inline,
    is_valid_utf8,
    is_variant_null,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from clickloom.functions.json_text import (
    unique_number_marker,
    quote_numbers,
    unquote_numbers,
)
from clickloom.functions.times import day_of, parse_event_time, minute_of, window_label
from clickloom.functions.topics import DEFAULT_PREFIX, is_subscribed
from clickloom.functions.validation import (
    EVENT_VARIANT_SCHEMA,
    event_validation_errors,
    is_valid_event,
    root_validation_error,
)
from clickloom.schemas import EVENT_COLUMNS, STRING_FIELDS

RECORD_KEY = ("topic", "partition_no", "record_offset")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Predicate pushdown inlines projected expressions into the filter, which would parse the same JSON once for each
    field the filter references. Wrapping the columns in a generator blocks that pushdown.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def with_json_fields(
    df: DataFrame, text: Column, **fields: tuple[str, str]
) -> DataFrame:
    """Extract typed JSON fields and add ``is_json``, which is true if ``text`` is exactly one UTF-8 JSON value.

    Each field is a ``(path, type)`` pair, such as ``("$.referrer", "variant")``, and is null if nothing matches it.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is wrapped in an array
    followed by its own checksum, which is parsed as the second element only if there is nothing in between.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    df = with_columns_evaluated_once(
        df, _wrapped=when(is_valid_utf8(text), try_parse_json(wrapped))
    )
    is_json = coalesce(
        try_variant_get("_wrapped", "$[1]", "bigint") == checksum, lit(False)
    )
    extracted_cols = {
        name: when(
            col("is_json"),
            try_variant_get("_wrapped", path.replace("$", "$[0]", 1), data_type),
        )
        for name, (path, data_type) in fields.items()
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, is_json=is_json), **extracted_cols
    ).drop("_wrapped")


def decode_records(records_df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the event columns, which are null for invalid records. Bad payloads never raise.

    ``is_json`` and ``members`` are kept in the result for diagnosing invalid payloads.
    """
    text = col("payload").cast("string")
    members = col("members")
    is_valid = col("is_valid")
    parsed_df = with_columns_evaluated_once(
        with_json_fields(records_df, text, members=("$", EVENT_VARIANT_SCHEMA)),
        is_valid=is_valid_event("members"),
    )

    event_cols = {
        name: when(is_valid, members[name].cast("string")) for name in STRING_FIELDS
    }
    event_cols["timestamp_text"] = event_cols.pop("timestamp")
    # Extract metadata from the raw text, because VARIANT would reformat numbers and reorder fields.
    marker = unique_number_marker(text)
    metadata = unquote_numbers(
        get_json_object(quote_numbers(text, marker), "$.metadata"), marker
    )
    event_cols["metadata"] = when(
        is_valid & ~is_variant_null(members["metadata"]), metadata
    )
    return with_columns_evaluated_once(
        parsed_df, ts=parse_event_time(event_cols["timestamp_text"])
    ).withColumns(event_cols)


def decode_subscribed_records(
    records_df: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Decode the records from topics under ``prefix``, including invalid ones."""
    return decode_records(records_df.filter(is_subscribed("topic", prefix)))


def consumed_events(records_df: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return the valid events from topics under ``prefix``, with their topic, partition and offset."""
    return (
        decode_subscribed_records(records_df, prefix)
        .filter("is_valid")
        .drop("payload", "is_json", "members", "is_valid")
    )


def classify_records(
    records_df: DataFrame, event_columns: Sequence[str], prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return subscribed records with only ``event_columns`` if valid, or log position, payload and errors if not."""
    errors = when(col("is_json"), event_validation_errors("members")).otherwise(
        root_validation_error("malformed")
    )
    error_details = when(
        ~col("is_valid"),
        struct(*RECORD_KEY, "appended_at", "payload", errors.alias("faults")),
    )
    decoded_df = decode_subscribed_records(records_df, prefix).withColumn(
        "evidence", error_details
    )
    return decoded_df.select("is_valid", *event_columns, "evidence.*")


def parse_records(records_df: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return all subscribed records with their event, date and minute columns, which are null for invalid payloads."""
    return decode_subscribed_records(records_df, prefix).select(
        *RECORD_KEY,
        "is_valid",
        *EVENT_COLUMNS,
        day_of("ts").alias("event_date"),
        window_label("ts").alias("window_label"),
    )


def drop_nulls(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any of the given columns, using filters that push down to the Parquet scan."""
    for name in col_names:
        df = df.filter(col(name).isNotNull())
    return df


def with_minute_window(events_df: DataFrame) -> DataFrame:
    """Add ``window_start``, the start of each event's one-minute window, dropping events with no event time."""
    return drop_nulls(events_df, "ts").withColumn("window_start", minute_of("ts"))
