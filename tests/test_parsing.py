"""Test decoding against Python's JSON and datetime parsers, using randomly corrupted synthetic payloads."""

import json
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql.functions import unix_micros

from clickloom.functions.times import parse_event_time
from clickloom.operators.ingestion import (
    build_outgoing_records,
    extract_published_events,
)
from clickloom.operators.parsing import parse_records
from clickloom.schemas import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    INGEST_REQUESTS_SCHEMA,
    OPTIONAL_STRING_FIELDS,
    REQUIRED_FIELDS,
)
from tests.support import (
    make_event_json,
    parse_exact_json,
    frame,
    make_log_df,
    collect_tuples,
)

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"


def damaged(rng, original, fragments):
    """Return the input with up to three short substrings deleted, inserted or replaced."""
    for _ in range(rng.randrange(4)):
        start = rng.randrange(len(original) + 1)
        original = (
            original[:start]
            + rng.choice(fragments)
            + original[start + rng.choice([0, 0, 1, 1, 3]) :]
        )
    return original


def refuse(constant):
    raise ValueError(f"{constant} is not JSON")


def expected_fields(payload):
    try:
        event = json.loads(payload.decode(), parse_float=Decimal, parse_constant=refuse)
    except ValueError:
        return None
    is_valid = (
        isinstance(event, dict)
        and all(isinstance(event.get(name), str) for name in REQUIRED_FIELDS)
        and all(
            isinstance(event.get(name), str | None) for name in OPTIONAL_STRING_FIELDS
        )
        and isinstance(event.get("metadata"), dict | None)
    )
    return [event.get(name) for name in EVENT_FIELDS] if is_valid else None


def expected_micros(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    since_epoch = timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - datetime(
        1970, 1, 1, tzinfo=UTC
    )
    return (
        since_epoch // datetime.resolution
        if re.fullmatch(TIMESTAMP_PATTERN, text)
        else None
    )


def test_fuzzed_payload_validation_and_decoding_match_python(spark):
    rng = random.Random(11)
    originals = [
        make_event_json(),
        make_event_json(
            page_url="/é\n",
            device=None,
            metadata={"a": [1, -2.5, True], "b": {"c": None}},
        ),
        make_event_json(
            session_id="", ip_address="::1", metadata={}, other=[{"user_id": 0}]
        ),
    ]
    fragments = [b"", b"\xff", "é".encode(), b"null", b"\\u0041", b"1e3", b"NaN"]
    fragments += [character.encode() for character in "{}[]\",:\\ \t\n\0-0.'/"]
    payloads = [
        damaged(rng, rng.choice(originals).encode(), fragments) for _ in range(20_000)
    ]

    parsed_df = (
        parse_records(make_log_df(spark, payloads))
        .select("record_offset", "is_valid", *EVENT_COLUMNS)
        .drop("ts")
    )
    actual = {
        payloads[offset]: (
            [*string_fields, metadata and parse_exact_json(metadata)]
            if is_valid
            else None
        )
        for offset, is_valid, *string_fields, metadata in collect_tuples(parsed_df)
    }
    assert {
        payload: actual[payload]
        for payload in payloads
        if actual[payload] != expected_fields(payload)
    } == {}
    assert (
        1_000
        < sum(fields is not None for fields in actual.values())
        < len(actual) - 1_000
    )


def test_metadata_numbers_keep_full_precision(spark):
    numbers = (
        '"a": 12345678901234567.89, "b": [1e400, -1E-400, {"c": 0.10}], "d": 1'
        + "0" * 60
    )
    texts = json.dumps({'1 "2" \\': "3.5\\", "long": 'x 1 \\"' * 50_000})
    metadata = f'{{{numbers}, "texts": {texts}, "e": -0.5}}'
    event_json = make_event_json(other=1.5, metadata="?").replace('"?"', metadata)
    requests = [
        (0, None, "/event", event_json),
        (1, None, "/events/batch", f"[{event_json}, {event_json}]"),
    ]
    published_df = extract_published_events(
        build_outgoing_records(frame(spark, requests, INGEST_REQUESTS_SCHEMA))
    ).select("payload")
    parsed_df = parse_records(
        make_log_df(
            spark,
            [event_json, *(payload for (payload,) in collect_tuples(published_df))],
        )
    )
    assert [
        parse_exact_json(text)
        for (text,) in collect_tuples(parsed_df.select("metadata"))
    ] == [parse_exact_json(metadata)] * 4


def test_fuzzed_timestamp_parsing_matches_python(spark):
    rng = random.Random(12)
    originals = [
        "2024-02-29",
        "2026-12-31 23:59:59",
        "1969-12-31T00:00:00.123456789Z",
        "2026-09-21T19:04:00.5-17:30",
    ]
    texts = {
        damaged(rng, rng.choice(originals), ["", *"01234567890123456789-+:.TZ "])
        for _ in range(40_000)
    }
    df = frame(spark, [(text,) for text in texts], "text string")
    actual = dict(
        collect_tuples(df.select("text", unix_micros(parse_event_time("text"))))
    )
    assert {
        text: actual[text] for text in texts if actual[text] != expected_micros(text)
    } == {}
