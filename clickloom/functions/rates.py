"""Error rates, severity levels and exactly rounded ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, lit, when

from clickloom.functions import ColumnOrName, to_column

DANGER_RATE_THRESHOLD = 0.05


def is_error(event_type: ColumnOrName = "event_type") -> Column:
    """Check whether the event type is exactly ``error``. The match is case- and whitespace-sensitive."""
    return to_column(event_type) == "error"


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` rounded half away from zero, or 0 for a zero denominator.

    Uses integer arithmetic because floating-point error could round exact ties such as 57/800 in either direction.
    """
    num, denom = (
        to_column(operand).cast("decimal(28, 0)")
        for operand in (numerator, denominator)
    )
    scale = 10**decimals
    scaled_ratio = call_function(
        "div", F.abs(num) * (2 * factor * scale) + F.abs(denom), F.abs(denom) * 2
    )
    sign = when((num < 0) == (denom < 0), 1).otherwise(-1)
    return when(denom == 0, 0.0).otherwise(scaled_ratio * sign / scale)


def error_rate(
    errors: ColumnOrName = "errors", total: ColumnOrName = "total"
) -> Column:
    """Return the error rate, rounded to four decimal places."""
    return rounded_ratio(errors, total, 4)


def percentage(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(value, total, 1, factor=100)


def percent_of_max(count: ColumnOrName, max_count: ColumnOrName) -> Column:
    """Return ``count`` as an unrounded percentage of ``max_count``, for scaling chart bars."""
    return to_column(count) * 100.0 / greatest(to_column(max_count), lit(1))


def exceeds_danger_threshold(rate: ColumnOrName = "rate") -> Column:
    return to_column(rate) > DANGER_RATE_THRESHOLD


def error_severity(rate: ColumnOrName = "rate") -> Column:
    """Classify an error rate as ``danger`` above 5%, ``warning`` above zero, or ``success`` otherwise."""
    return (
        when(exceeds_danger_threshold(rate), "danger")
        .when(to_column(rate) > 0, "warning")
        .otherwise("success")
    )
