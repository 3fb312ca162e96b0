"""Dates and timestamps from the sample tables, used as default arguments when jobs are called from Python.

The CLI never uses these defaults and requires the corresponding options to be set explicitly.
"""

from datetime import UTC, date, datetime

COUNTERS_EXPORTED_AT = datetime(2026, 9, 21, 19, tzinfo=UTC)
LOG_ENDS_AT = datetime(2026, 9, 22, 3, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2026, 9, 18, tzinfo=UTC)
FIRST_SCANNED_DAY = date(2026, 9, 10)
LAST_SCANNED_DAY = date(2026, 9, 13)
