"""Model daily and weekly traffic seasonality and forecast throughput."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from statistics import median
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
    zeroifnull,
)

from clickloom.functions import ColumnOrName
from clickloom.functions.aggregates import sum_if
from clickloom.functions.times import (
    DAY,
    HOUR,
    day_of,
    hour_of,
    hour_of_day,
    timestamp_literal,
    add_seconds,
)
from clickloom.schemas import STANDARD_EVENT_TYPES
from clickloom.storage.workspace import materialize

HOURS = list(range(24))
FORECAST_HOURS = 72
HISTORY_DAYS = 10


@dataclass(frozen=True)
class SeasonalProfile:
    """Multiplicative seasonal model: a weekday or weekend daily level times an hour-of-day share."""

    weekday_level: float
    weekend_level: float
    hour_shares: Sequence[float]

    @classmethod
    def fit(cls, counts: DataFrame, time_col: str) -> Self:
        """Fit the profile to counts with a ``total`` for each interval, of an hour or less, starting at ``time_col``.

        Every estimate is an unweighted median across days, which makes it robust to traffic spikes and outages.
        The history may have only two weekdays or weekend days, so the overall median is added as a sample to each.
        """
        by_hour = (
            counts.withColumn("hour", hour_of_day(time_col))
            .groupBy(day_of(time_col))
            .pivot("hour", HOURS)
        )
        counts_by_day = {
            day: hourly_counts
            for day, *hourly_counts in by_hour.sum("total").fillna(0).collect()
        }
        if not counts_by_day:
            return cls(0.0, 0.0, [0.0] * len(HOURS))
        overall_median = median(map(sum, counts_by_day.values()))

        def estimate_level(weekend: bool) -> float:
            daily_totals = (
                sum(hourly_counts)
                for day, hourly_counts in counts_by_day.items()
                if (day.weekday() >= 5) == weekend
            )
            return float(median([overall_median, *daily_totals]))

        # Additive smoothing: spread one extra event over the day so a low-traffic site's shares are not all zero.
        shares_by_day = (
            [
                (count + 1 / len(HOURS)) / (sum(hourly_counts) + 1)
                for count in hourly_counts
            ]
            for hourly_counts in counts_by_day.values()
        )
        shares = list(map(median, zip(*shares_by_day, strict=True)))
        return cls(
            estimate_level(weekend=False),
            estimate_level(weekend=True),
            [share / sum(shares) for share in shares],
        )

    def expected(self, start_time: ColumnOrName, seconds: int) -> Column:
        """Estimate events in the ``seconds`` from ``start_time``, linearly interpolating shares between hour midpoints."""
        position = (unix_seconds(start_time) + (seconds - HOUR) / 2) / HOUR
        fraction = position - floor(position)
        shares = lit(list(self.hour_shares))
        current_share, next_share = (
            shares[pmod(floor(position) + offset, lit(len(HOURS)))] for offset in (0, 1)
        )
        level = when(_is_weekend(start_time), self.weekend_level).otherwise(
            self.weekday_level
        )
        return (
            level
            * (current_share * (1 - fraction) + next_share * fraction)
            * seconds
            / HOUR
        )


def throughput_forecast(
    events: DataFrame,
    cutoff: datetime,
    history_days: int = HISTORY_DAYS,
    forecast_hours: int = FORECAST_HOURS,
    event_types: Sequence[str] = STANDARD_EVENT_TYPES,
) -> DataFrame:
    """Return forecast and actual hourly counts per event type from ``cutoff``, which must be on the hour.

    The model is fitted on the ``history_days`` before the cutoff. All types share one seasonal profile to reduce noise
    for rare types, and each type's forecast is scaled by its median share of daily events.
    """
    history_start, forecast_end = (
        add_seconds(timestamp_literal(cutoff), seconds)
        for seconds in (-history_days * DAY, forecast_hours * HOUR)
    )
    hourly_counts = materialize(
        events.filter(
            (col("ts") >= history_start)
            & (col("ts") < forecast_end)
            & col("event_type").isin(*event_types)
        )
        .groupBy("event_type", hour_of("ts").alias("hour_start"))
        .agg(F.count("*").alias("total"))
    )
    history = hourly_counts.filter(col("hour_start") < timestamp_literal(cutoff))
    profile = SeasonalProfile.fit(history, "hour_start")
    shares = (
        zeroifnull(sum_if(col("event_type") == event_type, "total")) / F.sum("total")
        for event_type in event_types
    )
    daily_shares = history.groupBy(day_of("hour_start")).agg(
        array(*shares).alias("shares")
    )
    median_shares = daily_shares.agg(
        *(zeroifnull(F.median(col("shares")[i])) for i in range(len(event_types)))
    ).first()
    type_share = map_from_arrays(lit(list(event_types)), lit(list(median_shares)))[
        col("event_type")
    ]

    forecast_grid = events.sparkSession.range(forecast_hours).select(
        explode(lit(list(event_types))).alias("event_type"),
        timestamp_seconds(
            unix_seconds(timestamp_literal(cutoff)) + col("id") * HOUR
        ).alias("hour_start"),
    )
    return forecast_grid.join(
        hourly_counts, ["event_type", "hour_start"], "left"
    ).select(
        "event_type",
        "hour_start",
        zeroifnull("total").alias("actual"),
        F.round(profile.expected("hour_start", HOUR) * type_share, 4).alias("forecast"),
    )


def _is_weekend(timestamp: ColumnOrName) -> Column:
    return weekday(day_of(timestamp)) >= 5
