"""Topic names: one topic per event type, under a common prefix."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from clickloom.functions import ColumnOrName, to_column

DEFAULT_PREFIX = "events"

# Matches valid Kafka topic names.
_VALID_TOPIC_PATTERN = r"\A[A-Za-z0-9._-]{1,249}\z"


def topic_name(event_type: ColumnOrName, prefix: str = DEFAULT_PREFIX) -> Column:
    return concat(lit(f"{prefix}."), event_type)


def is_valid_topic(topic: ColumnOrName) -> Column:
    return to_column(topic).rlike(_VALID_TOPIC_PATTERN)


def is_subscribed(
    topic: ColumnOrName = "topic", prefix: str = DEFAULT_PREFIX
) -> Column:
    return to_column(topic).startswith(f"{prefix}.")


def receipt_topic(prefix: str = DEFAULT_PREFIX) -> str:
    """Return the topic for all request receipts. The hyphen excludes it from the event subscription."""
    return f"{prefix}-receipts"


def dead_letter_topic(prefix: str = DEFAULT_PREFIX) -> str:
    """Return the dead-letter topic for rejected requests. The hyphen excludes it from the event subscription."""
    return f"{prefix}-quarantine"
