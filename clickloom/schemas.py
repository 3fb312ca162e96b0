"""Schema definitions for events and input tables."""

# Event fields as submitted by producers, in published order.
REQUIRED_FIELDS = ("user_id", "event_type", "timestamp")
OPTIONAL_STRING_FIELDS = ("session_id", "page_url", "device", "ip_address")
STRING_FIELDS = (*REQUIRED_FIELDS, *OPTIONAL_STRING_FIELDS)
EVENT_FIELDS = (*STRING_FIELDS, "metadata")

# The documented event types. Any other string is also a valid type.
STANDARD_EVENT_TYPES = (
    "click",
    "page_view",
    "scroll",
    "form_submit",
    "error",
    "logout",
    "signup",
    "purchase",
)

EVENT_COLUMNS = (
    "user_id",
    "event_type",
    "timestamp_text",
    *OPTIONAL_STRING_FIELDS,
    "metadata",
    "ts",
)

RECORD_KEY_SCHEMA = "topic string, partition_no bigint, record_offset bigint"
VALIDATION_ERRORS_TYPE = "array<struct<member: string, problem: string>>"

EVENTS_SCHEMA = (
    "user_id string, event_type string, timestamp_text string, session_id string, page_url string, "
    "device string, ip_address string, metadata string, ts timestamp"
)
TOPIC_RECORDS_SCHEMA = (
    f"{RECORD_KEY_SCHEMA}, appended_at timestamp, batch_id bigint, payload binary"
)
MICRO_BATCHES_SCHEMA = "batch_id bigint, processed_at timestamp"
INGEST_REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp, endpoint string, body string"
)
COUNTER_ENTRIES_SCHEMA = (
    "counter_key string, counter_field string, amount bigint, expires_at timestamp"
)
SNAPSHOTS_SCHEMA = (
    "pk string, sk string, total_events bigint, total_unique_users bigint, total_errors bigint, error_rate double, "
    "event_breakdown array<struct<name: string, n: bigint>>, device_counts array<struct<name: string, n: bigint>>, "
    "ttl bigint"
)
DASHBOARD_CALLS_SCHEMA = (
    "call_id bigint, called_at timestamp, endpoint string, lookup_value string, "
    "range_start string, range_end string, max_rows int"
)
