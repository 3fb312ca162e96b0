"""Match form submissions to the errors that follow them within a minute in the same visit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
    unix_micros,
    when,
)

from clickloom.functions.rates import is_error
from clickloom.functions.times import MICROS_PER_SECOND, MINUTE, tumbling_window_index
from clickloom.operators.ordering import with_running_aggregates
from clickloom.operators.parsing import RECORD_KEY
from clickloom.operators.skew import lookup_join, salted_join
from clickloom.operators.visits import VISIT_KEY, filter_visit_events
from clickloom.schemas import RECORD_KEY_SCHEMA

SUBMIT_EVENT_TYPE = "form_submit"

SIGNALS_SCHEMA = f"{RECORD_KEY_SCHEMA}, user_id string, session_id string, event_type string, page_url string, ts timestamp"
MATCHES_SCHEMA = f"{RECORD_KEY_SCHEMA}, page_url string, submitted_at timestamp, errors bigint, first_error_at timestamp"


def extract_signals(events: DataFrame) -> DataFrame:
    """Filter consumed events to signals: form submissions and errors."""
    signals = filter_visit_events(events).filter(
        (col("event_type") == SUBMIT_EVENT_TYPE) | is_error()
    )
    return signals.select(*RECORD_KEY, *VISIT_KEY, "event_type", "page_url", "ts")


def find_affected_signals(
    signals: DataFrame, new_signals: DataFrame, within: int = MINUTE
) -> DataFrame:
    """Return the submissions whose result ``new_signals`` may change, along with their candidate errors.

    Signals are grouped into time slots of ``within`` seconds, so a submission's errors are in its slot or the next.
    """
    slot = tumbling_window_index("ts", within)
    lookup_slots = (
        new_signals.select(
            *VISIT_KEY,
            "ts",
            explode(sequence(slot - is_error().cast("int"), slot + 1)).alias("slot"),
        )
        .groupBy(*VISIT_KEY, "slot")
        .agg(bool_or(col("slot") <= slot).alias("is_affected"))
    )
    candidates = lookup_join(
        signals.withColumn("slot", slot), lookup_slots, [*VISIT_KEY, "slot"], RECORD_KEY
    )
    return candidates.filter(col("is_affected") | is_error()).drop(
        "slot", "is_affected"
    )


def errors_after_submit(signals: DataFrame, within: int = MINUTE) -> DataFrame:
    """Return submissions followed by errors 0 to ``within`` seconds later, with the error count and first error time.

    This avoids a range join between submissions and errors. Each visit gets a running error count in reverse time
    order, and a submission's count is the difference between the values at its timestamp and just after its window.
    """
    is_submission = col("event_type") == SUBMIT_EVENT_TYPE
    per_timestamp = signals.groupBy(*VISIT_KEY, "ts").agg(
        count_if(is_error()).alias("n"), bool_or(is_submission).alias("submitted")
    )

    signs = when(col("submitted"), lit([1, -1])).otherwise(lit([1]))
    is_event_row = col("sign") > 0
    ts_micros = unix_micros("ts") + when(is_event_row, 0).otherwise(
        within * MICROS_PER_SECOND + 1
    )
    reverse_totals = with_running_aggregates(
        per_timestamp.withColumn("sign", explode(signs)),
        -floor(ts_micros / MICROS_PER_SECOND),
        [ts_micros.desc(), desc("sign")],
        sums={"errors": when(is_event_row, col("n"))},
        minima={"next_error": when(is_event_row & (col("n") > 0), col("ts"))},
        keys=VISIT_KEY,
    )
    error_counts = (
        reverse_totals.filter("submitted")
        .groupBy(*VISIT_KEY, "ts")
        .agg(
            F.sum(col("errors") * col("sign")).alias("errors"),
            F.min("next_error").alias("first_error_at"),
        )
        .filter(col("errors") > 0)
    )
    matches = salted_join(
        signals.filter(is_submission), error_counts, [*VISIT_KEY, "ts"], RECORD_KEY
    )
    return matches.select(
        *RECORD_KEY,
        "page_url",
        col("ts").alias("submitted_at"),
        "errors",
        "first_error_at",
    )
