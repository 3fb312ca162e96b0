"""Per-minute anomaly detection for throughput and error rate, against a time-of-day baseline."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    sequence,
    signum,
    sqrt,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickloom.functions.aggregates import sum_if, sum_columns
from clickloom.functions.rates import error_rate
from clickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hour_of,
    hour_of_day,
    tumbling_window_index,
)
from clickloom.models.rhythm import SeasonalProfile
from clickloom.operators.minutes import window_error_rate
from clickloom.operators.ordering import with_rolling_aggregates
from clickloom.storage.workspace import materialize

ANOMALY_THRESHOLD = 4.0
SPAN_DAYS = 14
INTERVAL_SECONDS = 15 * MINUTE
SILENCE_SECONDS = 6 * HOUR

# Pseudo-count of events used to shrink each hour's error rate towards the overall rate.
PRIOR_EVENTS = 1_000
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
MAD_SCALE_FACTOR = 1.4826

# An hour with at least this fraction of its expected traffic is busy, which shows that the archive was recording.
BUSY_FRACTION = 0.5
# Longest gap before a day that counts as an outage rather than a clock jump, for days with and without a busy hour.
CLOCK_JUMP_DAYS, STRAY_GAP_DAYS = 366, 7
# Timestamps from reset clocks cluster on one date, which can span two days across time zones.
RESET_CLOCK_DAYS = 2


@dataclass
class _ActivePeriod:
    """A sequence of days with no clock jump between them, covering ``[first, end)`` in epoch seconds."""

    first: int
    end: int
    busy_days: int = 1


def traffic_anomalies(
    events: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    span_days: int = SPAN_DAYS,
    last_day: date | None = None,
) -> DataFrame:
    """Score each minute and label its dominant ``anomaly``: ``error_burst``, ``rush``, ``lull`` or null.

    Scores are in robust standard deviations estimated from the data, because traffic is bursty and overdispersed.
    One minute may have too few events to show a sustained change, so a minute that deviates in the same direction as
    its trailing 15-minute window takes the window's score if that is more extreme. At night even this is too sparse,
    so an empty minute is also scored against the events expected since the last event, up to six hours back.

    The baseline is fitted on the ``span_days`` ending on ``last_day``, by default the latest such span with the most
    non-empty minutes. Empty minutes are scored across all of the archive's active periods, so outages are detected on
    any day. Non-empty minutes outside those periods are scored but never labelled ``lull``, so a client whose clock
    reports 1970 does not turn the intervening years into an outage.
    """
    minute_counts = materialize(
        window_error_rate(events).select("window_start", "total", "errors")
    )
    minutes = _compute_minute_baselines(
        minute_counts, *_resolve_training_span(minute_counts, span_days, last_day)
    )
    metrics = {
        "throughput": ("total", "expected_total"),
        "error": ("errors", "expected_errors"),
    }
    minute_residuals = {
        f"own_{name}": _anscombe_residual(*map(F.col, pair))
        for name, pair in metrics.items()
    }
    rolling_sums = {
        f"recent_{col}": F.sum(col) for pair in metrics.values() for col in pair
    }
    rolling_residuals = {
        f"stretch_{name}": _anscombe_residual(*(F.col(f"recent_{col}") for col in pair))
        for name, pair in metrics.items()
    }
    rolling_counts = with_rolling_aggregates(
        _with_missed_events(minutes), "window_start", INTERVAL_SECONDS, rolling_sums
    )
    residuals = materialize(
        rolling_counts.withColumns(minute_residuals | rolling_residuals)
    )

    mad_exprs = (
        percentile_approx(F.abs(name), 0.5).alias(name)
        for name in minute_residuals | rolling_residuals
    )
    mads = residuals.filter("in_span").agg(*mad_exprs).first()
    stddevs = {
        name: max((mad or 0) * MAD_SCALE_FACTOR, 1.0)
        for name, mad in mads.asDict().items()
    }
    gap_score = when(
        F.col("total") == 0,
        _anscombe_residual(lit(0), F.col("missed")) / stddevs["stretch_throughput"],
    )

    def score_metric(name: str) -> Column:
        minute_score, rolling_score = (
            F.col(col) / stddevs[col] for col in (f"own_{name}", f"stretch_{name}")
        )
        use_rolling = (minute_score * signum(rolling_score) >= 1) & (
            F.abs(rolling_score) > F.abs(minute_score)
        )
        return F.round(
            when(use_rolling, rolling_score).otherwise(minute_score), 2
        ).alias(f"{name}_score")

    anomaly = (
        when(
            F.col("error_score") >= greatest("throughput_score", lit(threshold)),
            "error_burst",
        )
        .when(F.col("throughput_score") >= threshold, "rush")
        .when((F.col("throughput_score") <= -threshold) & F.col("is_active"), "lull")
    )
    scored = residuals.select("*", *map(score_metric, metrics))
    return scored.withColumn(
        "throughput_score", least("throughput_score", F.round(gap_score, 2))
    ).select(
        "window_start",
        "total",
        F.round("expected_total", 2).alias("expected_total"),
        "throughput_score",
        "errors",
        error_rate().alias("rate"),
        F.round("expected_rate", 4).alias("expected_rate"),
        "error_score",
        anomaly.alias("anomaly"),
    )


def _resolve_training_span(
    minute_counts: DataFrame, span_days: int, last_day: date | None
) -> tuple[int, int]:
    """Return the training span as ``[start, end)`` in epoch seconds. An inferred span is trimmed to its events."""
    if last_day:
        end = (last_day - date(1970, 1, 1)).days * DAY + DAY
        return end - span_days * DAY, end
    epoch_seconds = unix_seconds("window_start")
    day_no = tumbling_window_index("window_start", DAY).alias("day_no")
    bounds = (F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last"))
    daily = minute_counts.groupBy(day_no).agg(count("*").alias("minutes"), *bounds)
    exploded = daily.withColumn(
        "last_day", explode(sequence("day_no", F.col("day_no") + span_days - 1))
    )
    spans = exploded.groupBy("last_day").agg(
        F.min("first"), F.max("last") + MINUTE, *sum_columns("minutes")
    )
    ranked_spans = spans.orderBy(desc("minutes"), desc("last_day"))
    return tuple(ranked_spans.drop("last_day", "minutes").first() or (0, 0))


def _find_active_ranges(
    minute_counts: DataFrame, profile: SeasonalProfile, start: int, end: int
) -> list[tuple[int, int]]:
    """Return the archive's active periods as ``[start, end)`` in epoch seconds, always including the training span.

    A period starts at a busy hour, since a few late events may predate the archive. It continues through outages and
    low-traffic days until a clock jump. A few isolated days far from the training span are dropped as clock errors.
    """
    epoch_seconds = unix_seconds("window_start")
    bounds = (
        F.min(epoch_seconds).alias("first"),
        (F.max(epoch_seconds) + MINUTE).alias("end"),
    )
    hourly = minute_counts.groupBy(hour_of("window_start").alias("hour_start")).agg(
        *sum_columns("total"), *bounds
    )
    busy_start = when(
        F.col("total") >= BUSY_FRACTION * profile.expected("hour_start", HOUR),
        F.col("first"),
    )
    daily = hourly.groupBy(tumbling_window_index("hour_start", DAY)).agg(
        F.min(busy_start), F.max("end")
    )
    periods: list[_ActivePeriod] = []
    for day_no, first_busy, day_end in sorted(daily.collect()):
        is_busy = first_busy is not None
        if periods and day_no - (periods[-1].end - 1) // DAY <= (
            CLOCK_JUMP_DAYS if is_busy else STRAY_GAP_DAYS
        ):
            periods[-1].end = day_end
            periods[-1].busy_days += is_busy
        elif is_busy:
            periods.append(_ActivePeriod(first_busy, day_end))
    valid_periods = (
        p
        for p in periods
        if p.busy_days > RESET_CLOCK_DAYS or (p.first < end and start < p.end)
    )
    return [(start, end), *((p.first, p.end) for p in valid_periods)]


def _compute_minute_baselines(
    minute_counts: DataFrame, start: int, end: int
) -> DataFrame:
    in_span = unix_seconds("window_start").between(start, end - 1)
    profile = SeasonalProfile.fit(minute_counts.filter(in_span), "window_start")
    minutes = minute_counts.withColumn("is_active", lit(False))
    for bounds in _find_active_ranges(minute_counts, profile, start, end):
        time_spine = minute_counts.sparkSession.range(*bounds, MINUTE)
        minutes = minutes.union(
            time_spine.select(timestamp_seconds("id"), lit(0), lit(0), lit(True))
        )
    return (
        minutes.groupBy("window_start")
        .agg(*sum_columns("total", "errors"), bool_or("is_active").alias("is_active"))
        .withColumns({"in_span": in_span, "hour": hour_of_day("window_start")})
        .join(
            _compute_baseline_error_rates(minute_counts.filter(in_span)), "hour", "left"
        )
        .fillna({"expected_rate": 0.0})
        .withColumn("expected_total", profile.expected("window_start", MINUTE))
        .withColumn("expected_errors", F.col("expected_rate") * F.col("total"))
    )


def _with_missed_events(minutes: DataFrame) -> DataFrame:
    """Add ``missed``, the number of events expected in the empty minutes since the last non-empty one."""
    is_empty = F.col("total") == 0
    last_event = F.max(when(~is_empty, F.col("window_start")))
    lookback_aggs = {"last_event": last_event, "missed": F.sum("expected_total")}
    with_lookback = with_rolling_aggregates(
        minutes, "window_start", SILENCE_SECONDS, lookback_aggs
    )
    # A minute with no event in its lookback window gets its own partition, as the full rolling sum counts as missed.
    gap_window = Window.partitionBy(coalesce("last_event", "window_start")).orderBy(
        "window_start"
    )
    gap_total = sum_if(is_empty, "expected_total").over(gap_window)
    return with_lookback.withColumn(
        "missed",
        when(F.col("last_event").isNull(), F.col("missed")).otherwise(gap_total),
    )


def _compute_baseline_error_rates(minutes: DataFrame) -> DataFrame:
    """Return ``expected_rate`` per hour of day, using the median across days so bursts do not skew the baseline."""
    day_no = tumbling_window_index("window_start", DAY)
    rate = F.col("errors") / F.col("total")
    hourly = minutes.groupBy(day_no, hour_of_day("window_start").alias("hour")).agg(
        *sum_columns("total", "errors")
    )
    medians = hourly.groupBy("hour").agg(
        median(rate).alias("rate"), *sum_columns("total")
    )
    overall_rate = (
        minutes.groupBy(day_no)
        .agg(*sum_columns("total", "errors"))
        .agg(median(rate))
        .scalar()
    )
    smoothed_rate = (F.col("rate") * F.col("total") + overall_rate * PRIOR_EVENTS) / (
        F.col("total") + PRIOR_EVENTS
    )
    return medians.select("hour", smoothed_rate.alias("expected_rate"))


def _anscombe_residual(observed: Column, expected: Column) -> Column:
    """Return the Anscombe residual, which has approximately unit variance for a Poisson count of any size."""
    return 2 * (sqrt(observed + 3 / 8) - sqrt(expected + 3 / 8))
