"""Test column expressions for event time, labels, exact rounding and topic names."""

from datetime import date
from fractions import Fraction

from pyspark.sql.functions import col

from clickloom.functions import rates, times, topics
from tests.support import at, frame, collect_tuples

VALID_TIMESTAMPS = {
    "2026-04-13": "00:00:00",
    "2026-04-13T12:00:00": "12:00:00",
    "2026-04-13 12:00:00": "12:00:00",
    "2026-04-13T12:00:00Z": "12:00:00",
    "2026-04-13T12:00:10.5Z": "12:00:10.500000",
    "2026-04-13T12:00:59.999999999Z": "12:00:59.999999",
    "2026-04-13T14:00:30+02:00": "12:00:30",
    "2026-04-12T18:00:00-18:00": "12:00:00",
    "2026-10-04T02:30:00": "2026-10-04T02:30:00",
    "2024-02-29": "2024-02-29T00:00:00",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2026",
    "1776081600",
    "12:00:00",
    "2026-4-13",
    "2026-02-30",
    "0000-01-01",
    "2026-04-13Z",
    "2026-04-13T12:00",
    "2026-04-13T24:00:00",
    "2026-04-13T23:59:60",
    "2026-04-13t12:00:00z",
    "2026-04-13T12:00:00.",
    "2026-04-13T12:00:00.0123456789",
    "2026-04-13T12:00:00+18:01",
    "2026-04-13T12:00:00+01:60",
    "2026-04-13T12:00:00+0200",
    "2026-04-13T12:00:00+02:00Z",
    "2026-04-13T12:00:00ZZ",
    " 2026-04-13",
    "2026-04-13\n",
    "٢٠٢٦-04-13",
]


def evaluate_expression(spark, values, data_type, expression):
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_tuples(df.select("value", expression.alias("result"))))


def test_parse_event_time_accepts_only_strict_formats(spark):
    expected = {
        text: at(timestamp) for text, timestamp in VALID_TIMESTAMPS.items()
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    assert (
        evaluate_expression(spark, expected, "string", times.parse_event_time("value"))
        == expected
    )


def test_truncates_and_formats_pre_epoch_timestamps(spark):
    df = frame(spark, [(at("1969-12-31T23:59:07.5"),)], "ts timestamp")
    formatters = (times.short_label, times.window_label, times.snapshot_label)
    functions = (times.minute_of, times.hour_of, times.day_of, *formatters)
    assert collect_tuples(
        df.select(*(function("ts").alias(function.__name__) for function in functions))
    ) == [
        (
            at("1969-12-31T23:59:00"),
            at("1969-12-31T23:00:00"),
            date(1969, 12, 31),
            "23:59",
            "1969-12-31T23:59:00",
            "1969-12-31T23:59:07+00:00",
        )
    ]


def test_error_rate_rounds_exactly_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (-32, 3, 32, 160, 800)
        for numerator in range(-60, 801)
    ]
    pairs += [(2**63 - 1, 2**63 - 2), (57 * 10**16, 800 * 10**16)]

    def compute_expected_rate(numerator, denominator):
        quotient = Fraction(numerator, denominator)
        return int(quotient * 10_000 + Fraction(1 if quotient > 0 else -1, 2)) / 10_000

    rates_df = frame(spark, [*pairs, (5, 0)], "errors bigint, total bigint").withColumn(
        "rate", rates.error_rate()
    )
    assert collect_tuples(rates_df) == [
        *(
            (errors, total, compute_expected_rate(errors, total))
            for errors, total in pairs
        ),
        (5, 0, 0.0),
    ]


def test_error_severity_lower_bounds_are_exclusive(spark):
    expected = {0.0: "success", 0.0001: "warning", 0.05: "warning", 0.0501: "danger"}
    assert (
        evaluate_expression(spark, expected, "double", rates.error_severity("value"))
        == expected
    )


def test_validates_topic_name_length_and_characters(spark):
    expected = {
        "": True,
        "wish-list.add_2": True,
        "x" * 242: True,
        "x" * 243: False,
        "é": False,
        "click\n": False,
    }
    assert (
        evaluate_expression(
            spark,
            expected,
            "string",
            topics.is_valid_topic(topics.topic_name(col("value"))),
        )
        == expected
    )
