"""Validate, route and encode posted requests as topic records, in a single stage with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    forall,
    from_json,
    get,
    inline,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from clickloom.functions.json_text import (
    unique_number_marker,
    quote_numbers,
    unquote_numbers,
)
from clickloom.functions.topics import (
    DEFAULT_PREFIX,
    is_valid_topic,
    is_subscribed,
    dead_letter_topic,
    receipt_topic,
    topic_name,
)
from clickloom.functions.validation import (
    EVENT_VARIANT_SCHEMA,
    array_validation_errors,
    event_validation_errors,
    is_valid_event,
    root_validation_error,
)
from clickloom.operators.parsing import with_columns_evaluated_once, with_json_fields
from clickloom.schemas import EVENT_FIELDS, VALIDATION_ERRORS_TYPE, STRING_FIELDS

SINGLE_ENDPOINT = "/event"
BATCH_ENDPOINT = "/events/batch"
ENDPOINTS = (SINGLE_ENDPOINT, BATCH_ENDPOINT)

EVENT_JSON_SCHEMA = "struct<{}>".format(
    ", ".join(f"`{name}`: string" for name in EVENT_FIELDS)
)
RECEIPT_JSON_SCHEMA = "struct<status: string, topic: string, event_count: bigint>"
REJECTION_JSON_SCHEMA = f"struct<endpoint: string, reason: string, faults: {VALIDATION_ERRORS_TYPE}, body: string>"


def with_validation_errors(requests: DataFrame) -> DataFrame:
    """Add a ``faults`` column listing every event schema violation in the request body or its elements."""
    is_batch = col("endpoint") == BATCH_ENDPOINT
    parsed = with_json_fields(
        requests,
        col("body"),
        members=("$", EVENT_VARIANT_SCHEMA),
        elements=("$", f"array<{EVENT_VARIANT_SCHEMA}>"),
    )
    # This check uses codegen while building the error list is interpreted, so short-circuit the common valid case.
    parsed = with_columns_evaluated_once(
        parsed, is_good_event=~is_batch & is_valid_event("members")
    )
    errors = (
        when(col("is_good_event"), array())
        .when(~col("is_json"), root_validation_error("malformed"))
        .when(~is_batch, event_validation_errors("members"))
        .when(col("elements").isNull(), root_validation_error("not_array"))
        .otherwise(array_validation_errors("elements"))
    )
    return with_columns_evaluated_once(parsed, faults=errors).select(
        *requests.columns, "faults"
    )


def validate_requests(requests: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add each request's ``status`` and the ``events`` to publish. A request is accepted or rejected as a whole.

    The status is ``sent``, ``invalid``, ``bad_topic`` (an event type maps to an invalid topic) or ``unknown_endpoint``.
    """
    is_valid = size("faults") == 0
    # With an array schema, from_json parses a single object as a one-element array.
    events = transform(
        from_json(quote_numbers("body", "mark"), f"array<{EVENT_JSON_SCHEMA}>"),
        lambda event: event.withField(
            "metadata", unquote_numbers(event["metadata"], "mark")
        ),
    )
    with_marker = with_columns_evaluated_once(
        with_validation_errors(requests), mark=unique_number_marker("body")
    )
    parsed = with_columns_evaluated_once(
        with_marker, events=when(is_valid, events)
    ).drop("mark")
    is_routable = forall(
        "events", lambda event: is_valid_topic(topic_name(event["event_type"], prefix))
    )
    status = (
        when(~col("endpoint").isin(*ENDPOINTS), "unknown_endpoint")
        .when(~is_valid, "invalid")
        .when(~is_routable, "bad_topic")
        .otherwise("sent")
    )
    validated = with_columns_evaluated_once(parsed, status=status)
    return validated.withColumn(
        "events", when(col("status") == "sent", col("events")).otherwise(array())
    )


def encode_event(event: Column) -> Column:
    """Serialise an event as JSON with exactly the eight schema fields, writing null for missing ones."""
    string_fields_json = to_json(
        struct(*(event[name].alias(name) for name in STRING_FIELDS)),
        {"ignoreNullFields": "false"},
    )
    # The metadata is already JSON, so concatenate it as is to avoid double encoding.
    metadata = coalesce(event["metadata"], lit("null"))
    return concat(
        lit("{"),
        btrim(string_fields_json, lit("{}")),
        lit(',"metadata":'),
        metadata,
        lit("}"),
    )


def build_outgoing_records(
    requests: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Build all ingestion output as ``(request_id, received_at, topic, element_no, payload)`` records.

    Receipts and rejected bodies are included on their own topics, so a single sink commits all output for a request
    together and each body is validated only once.
    """

    def build_record(topic: Column, element_no: Column, payload: Column) -> Column:
        return struct(
            topic.alias("topic"),
            element_no.alias("element_no"),
            payload.alias("payload"),
        )

    def build_status_records(topic: str, *fields: Column | str) -> Column:
        return array(build_record(lit(topic), lit(0), to_json(struct(*fields))))

    event_records = transform(
        "events",
        lambda event, index: build_record(
            topic_name(event["event_type"], prefix), index, encode_event(event)
        ),
    )
    rejection = build_status_records(
        dead_letter_topic(prefix),
        "endpoint",
        col("status").alias("reason"),
        "faults",
        "body",
    )
    single_event_topic = when(
        col("endpoint") == SINGLE_ENDPOINT,
        topic_name(get("events", 0)["event_type"], prefix),
    )
    receipt = build_status_records(
        receipt_topic(prefix),
        "status",
        single_event_topic.alias("topic"),
        size("events").alias("event_count"),
    )
    records = concat(
        when(col("status") == "sent", event_records).otherwise(rejection), receipt
    )
    return validate_requests(requests, prefix).select(
        "request_id", "received_at", inline(records)
    )


def extract_published_events(
    records: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Extract events from outgoing records, returning each payload with its main fields as columns."""
    events = records.filter(is_subscribed("topic", prefix)).withColumn(
        "event", from_json("payload", EVENT_JSON_SCHEMA)
    )
    event_cols = (
        "event.user_id",
        col("event.timestamp").alias("timestamp_text"),
        "event.page_url",
        "event.device",
    )
    return events.select("request_id", "element_no", "topic", "payload", *event_cols)


def extract_receipts(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Extract receipts from outgoing records as ``(request_id, status, topic, event_count)``."""
    return _parse_topic_payloads(records, receipt_topic(prefix), RECEIPT_JSON_SCHEMA)


def extract_rejections(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Extract dead-lettered requests from outgoing records as ``(request_id, endpoint, reason, faults, body)``."""
    return _parse_topic_payloads(
        records, dead_letter_topic(prefix), REJECTION_JSON_SCHEMA
    )


def validation_failures(requests: DataFrame) -> DataFrame:
    """Count validation errors and affected requests by endpoint, field and error type."""
    validated = with_validation_errors(
        requests.filter(col("endpoint").isin(*ENDPOINTS))
    )
    return (
        validated.select("request_id", "endpoint", inline("faults"))
        .groupBy("endpoint", "member", "problem")
        .agg(count("*").alias("faults"), count_distinct("request_id").alias("requests"))
    )


def _parse_topic_payloads(records: DataFrame, topic: str, schema: str) -> DataFrame:
    topic_records = records.filter(col("topic") == topic)
    return topic_records.withColumn("notice", from_json("payload", schema)).select(
        "request_id", "notice.*"
    )
