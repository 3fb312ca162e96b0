"""Event time parsing, tumbling windows and timestamp formatting.

All calculations use UTC epoch time, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from clickloom.functions import ColumnOrName

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONED_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,9}})?(?:Z|[+-]\d\d:\d\d)"
)


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or timestamp with seconds, returning null for any other input.

    Spark's cast is too lenient (it parses ``12:00:00`` as today) and defaults to the session time zone. So date-only
    values get midnight, every value gets a fallback ``Z``, and only values matching the strict format are cast.
    """
    normalized = concat(
        regexp_replace(text, rf"\A{_DATE_PATTERN}\z", "$0T00:00:00"), lit("Z")
    )
    return regexp_extract(
        normalized, rf"\A({_ZONED_TIMESTAMP_PATTERN})Z?\z", 1
    ).try_cast("timestamp")


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def add_seconds(ts: ColumnOrName, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def tumbling_window_index(ts: ColumnOrName, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / window_seconds)


def period_start(ts: ColumnOrName, window_seconds: int) -> Column:
    """Return the start of the tumbling window containing ``ts``. Windows are half-open: ``[start, end)``."""
    return timestamp_seconds(tumbling_window_index(ts, window_seconds) * window_seconds)


def truncate_to_second(ts: ColumnOrName) -> Column:
    return timestamp_seconds(unix_seconds(ts))


def minute_of(ts: ColumnOrName) -> Column:
    return period_start(ts, MINUTE)


def hour_of(ts: ColumnOrName) -> Column:
    return period_start(ts, HOUR)


def day_of(ts: ColumnOrName) -> Column:
    return date_from_unix_date(tumbling_window_index(ts, DAY).cast("int"))


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(tumbling_window_index(ts, HOUR), lit(24))


def short_label(ts: ColumnOrName) -> Column:
    """Format ``ts`` as hour and minute, e.g. ``08:05``."""
    return concat(
        _pad_two_digits(hour_of_day(ts)),
        lit(":"),
        _pad_two_digits(pmod(tumbling_window_index(ts, MINUTE), lit(60))),
    )


def window_label(ts: ColumnOrName) -> Column:
    """Format ``ts`` truncated to the minute, e.g. ``2026-09-07T08:05:00``."""
    return concat(_format_iso_minute(ts), lit(":00"))


def snapshot_label(ts: ColumnOrName) -> Column:
    """Format ``ts`` truncated to the second, e.g. ``2026-09-07T08:05:31+00:00``."""
    return concat(
        _format_iso_minute(ts),
        lit(":"),
        _pad_two_digits(pmod(unix_seconds(ts), lit(60))),
        lit("+00:00"),
    )


def _format_iso_minute(ts: ColumnOrName) -> Column:
    return concat(day_of(ts).cast("string"), lit("T"), short_label(ts))


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
