"""Small input tables with a high density of edge cases that are rare in real data.

All data is synthetic, including the corrupt payloads and request bodies. Values differ only in case, whitespace or
Unicode form, each column is skewed toward one value, and timestamps fall on or one microsecond either side of minute,
hour, session and TTL boundaries.
"""

import json
import random
from datetime import timedelta

from tests.support import add_input_file, at

USER_IDS = ["guest"] * 6 + [
    "",
    "Guest",
    "guest ",
    "acct-2",
    "acct-10",
    "a:b",
    "é",
    "é",
    "～",
    "\U0001f381",
]
FUNNEL_TYPES = ["page_view", "click", "form_submit", "purchase", "error"]
EVENT_TYPES = FUNNEL_TYPES * 6 + [
    "signup",
    "Error",
    "error ",
    "",
    "menu/open",
    "video:play",
]
PAGES = ["/"] * 12 + [
    None,
    None,
    "",
    "/a:b",
    "/A",
    "/～",
    "/\U0001f381",
    *(f"/p{i}" for i in range(26)),
]
DEVICES = ["mobile"] * 3 + ["TV", "tv", "", "console:gen4", None]
SESSION_IDS = ["s1"] * 5 + ["s2", "", None]
METADATA = [
    None,
    {},
    {"referrer": "mail"},
    {"referrer": "", "a.b": [1, {"c": None}]},
    {"referrer": 17, "Referrer": "x", "": True},
    {"referrer": None, "order": {"referrer": "nested", "amount": 32.0}},
    {"referrer": 'quote " brace }', "digits": "12", "big": 1e30},
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[3]",
    "{",
    "a=1",
    '{"referrer": "x"} trailing',
    "{}{}",
]
INVALID_FIELD_OVERRIDES = [
    {"user_id": 7},
    {"event_type": None},
    {"device": []},
    {"metadata": "{}"},
    {"metadata": [1]},
    {"page_url": True},
]

LOG_START = at("2026-09-21T19:00:00")
ONE_MICROSECOND = timedelta(microseconds=1)


def write_edge_case_tables(data_dir, seed):
    rng = random.Random(seed)
    batches = _generate_batches(rng)
    tables = {
        "archived_events": _generate_archived_events(rng),
        "micro_batches": batches,
        "topic_records": _generate_topic_records(rng, len(batches)),
        "ingest_requests": _generate_requests(rng),
        "stored_counters": _counters(rng),
        "stored_snapshots": _generate_snapshots(rng),
        "dashboard_calls": _generate_api_calls(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        add_input_file(data_dir, name, rows[: len(rows) // 2])
        add_input_file(data_dir, name, rows[len(rows) // 2 :])
    return str(data_dir)


def _random_boundary_time(rng, start, step_seconds, num_steps):
    """Return a random timestamp on a step boundary, or one microsecond before or after it."""
    return (
        start
        + timedelta(seconds=step_seconds * rng.randrange(num_steps))
        + ONE_MICROSECOND * rng.choice([-1, 0, 0, 1])
    )


def _generate_archived_events(rng):
    days = [
        "1969-12-31",
        "2026-09-10",
        "2026-09-14",
        "2026-09-16",
        "2026-09-17",
        "2026-09-18",
        "2036-02-07",
    ]
    rows = []
    for _ in range(900):
        start = at(rng.choice(days))
        metadata = rng.choice(METADATA)
        rows.append(
            {
                "user_id": rng.choice([*USER_IDS, None]),
                "event_type": rng.choice([*EVENT_TYPES, None]),
                "timestamp_text": rng.choice(["as sent", None]),
                "session_id": rng.choice(SESSION_IDS),
                "page_url": rng.choice(PAGES),
                "device": rng.choice(DEVICES),
                "metadata": (
                    rng.choice(MALFORMED_JSON)
                    if metadata is None
                    else json.dumps(metadata)
                ),
                "ts": rng.choice(
                    [
                        None,
                        *(
                            _random_boundary_time(rng, start, seconds, 4)
                            for seconds in (30, 60, 600, 1800, 1800)
                        ),
                    ]
                ),
            }
        )
    # Add a chain of users, each sharing one session with the next, and one isolated user.
    for i in range(24):
        for session in (i, i + 1):
            rows.append(
                {
                    "user_id": f"link-{i * 7 % 24}",
                    "event_type": "click",
                    "session_id": f"c{session}",
                }
            )
    rows.append(
        {
            "user_id": "alone",
            "event_type": "click",
            "session_id": "own",
            "page_url": "/lone",
            "ts": LOG_START,
        }
    )
    return rows + rng.sample(rows, 60) + [rows[0]] * 40 + [{}]


def _generate_batches(rng):
    timestamps = [_random_boundary_time(rng, LOG_START, 1800, 12) for _ in range(30)]
    return list(enumerate([*timestamps, LOG_START + timedelta(hours=6)]))


def _random_timestamp_string(rng, ts):
    variants = [
        ts.isoformat(),
        ts.strftime("%Y-%m-%dT%H:%M:%S.%f999Z"),
        ts.strftime("%Y-%m-%d %H:%M:%S"),
        (ts - timedelta(hours=3, minutes=30)).strftime("%Y-%m-%dT%H:%M:%S.%f-03:30"),
    ]
    return rng.choice(
        [
            *variants * 6,
            ts.strftime("%Y-%m-%d"),
            "",
            "19:00:00",
            "1790017200",
            "2026-02-30T00:00:00Z",
        ]
    )


def _generate_event(rng):
    start = rng.choice([LOG_START] * 40 + [at("1969-12-31T23:58:00"), at("2036-02-07")])
    event = {
        "user_id": rng.choice(USER_IDS),
        "event_type": rng.choice([*EVENT_TYPES, *["form_submit", "error"] * 6]),
        "timestamp": _random_timestamp_string(
            rng, _random_boundary_time(rng, start, 30, rng.choice([6, 120]))
        ),
    }
    optional = {
        "session_id": SESSION_IDS,
        "page_url": PAGES,
        "device": DEVICES,
        "metadata": METADATA,
        "User_Id": [1],
    }
    return event | {
        name: rng.choice(values)
        for name, values in optional.items()
        if rng.random() < 0.85
    }


def _generate_invalid_event(rng):
    event = _generate_event(rng)
    without_timestamp = {
        name: value for name, value in event.items() if name != "timestamp"
    }
    return rng.choice(
        [
            event | rng.choice(INVALID_FIELD_OVERRIDES),
            without_timestamp | rng.choice(INVALID_FIELD_OVERRIDES),
            [event],
            json.dumps(event),
            None,
        ]
    )


def _generate_topic_records(rng, batch_count):
    rows = []
    for position in range(600):
        content = (
            _generate_event(rng) if rng.random() < 0.9 else _generate_invalid_event(rng)
        )
        payload = json.dumps(content, ensure_ascii=position % 2 == 0).encode()
        if rng.random() < 0.08:
            invalid_utf8 = payload.replace(b'"user_id": "', b'"user_id": "\xc3')
            payload = rng.choice(
                [
                    None,
                    b"",
                    payload[:-1],
                    payload + b" x",
                    payload + payload,
                    invalid_utf8,
                ]
            )
        rows.append(
            {
                "topic": rng.choice(
                    ["events.click"] * 12
                    + ["events.", "events.error", "events", "Events.error"]
                ),
                "partition_no": rng.choice([0] * 8 + [1]),
                "record_offset": 65_300 + position + 200_000 * (position > 500),
                "appended_at": _random_boundary_time(
                    rng, LOG_START + timedelta(minutes=59), 30, 8
                ),
                "batch_id": rng.choice([None, *range(-1, batch_count - 1)]),
                "payload": payload,
            }
        )
    return rows


def _generate_requests(rng):
    rows = []
    for request_id in range(250):
        events = [
            (
                _generate_event(rng)
                if rng.random() < 0.85
                else _generate_invalid_event(rng)
            )
            for _ in range(rng.randrange(4))
        ]
        endpoint, content = rng.choice(
            [("/events/batch", events), ("/event", (events or [[]])[0])]
        )
        body = (
            json.dumps(content, indent=rng.choice([None, 1]))
            if rng.random() < 0.85
            else rng.choice(MALFORMED_JSON)
        )
        rows.append(
            (
                request_id,
                LOG_START,
                rng.choice([endpoint] * 10 + ["/Event", "/events/batch"]),
                body,
            )
        )
    for request_id in range(250, 330):
        rows.append(
            (
                request_id,
                _random_boundary_time(rng, LOG_START, 3600, 9),
                *rng.choice(rows[:15])[2:],
            )
        )
    return rows


def _counters(rng):
    values = {
        "page": PAGES,
        "user": USER_IDS,
        "device": DEVICES,
        "events": EVENT_TYPES,
        "devices": DEVICES,
        "pages": PAGES,
    }
    fields_by_key = {
        "top_pages": PAGES,
        "events_per_user": USER_IDS,
        "device_counts": DEVICES,
        "event_type_counts": EVENT_TYPES,
    }
    keys = [
        (key, field)
        for key, fields in fields_by_key.items()
        for field in fields
        if rng.random() < 0.9
    ]
    for _ in range(500):
        dimension = rng.choice(["page", "user", "device"])
        facet = rng.choice(["events", "devices", "pages", "pages"])
        keys.append(
            (
                f"{dimension}_{facet}:{rng.choice(values[dimension]) or ''}",
                rng.choice(values[facet]),
            )
        )
    keys += [("user_pages:guest", page) for page in PAGES]
    for _ in range(120):
        minute = LOG_START + timedelta(hours=rng.randrange(24))
        label = minute.strftime("%Y-%m-%dT%H:%M:") + rng.choice(["00"] * 8 + ["30"])
        prefix = rng.choice(
            [
                f"event_counts:{rng.choice(EVENT_TYPES)}",
                "event_counts",
                *["error_rate"] * 2,
                "unique_users",
            ]
        )
        fields = (
            ["total", "errors", "rate"] if prefix == "error_rate" else ["", "", "x"]
        )
        keys.append((f"{prefix}:{label}", rng.choice(fields)))
    keys += [
        ("top_pages_old", "/"),
        ("top_pages:x", "/"),
        ("user_events", "click"),
        ("error_rate:soon", "total"),
    ]
    expiries = [
        None,
        None,
        LOG_START,
        LOG_START + ONE_MICROSECOND,
        LOG_START + timedelta(hours=1),
    ]
    entries = dict.fromkeys(key for key in keys if key[1] is not None)
    return [
        (key, field, rng.choice([0, 1, 1, 2, 32, 57, 800]), rng.choice(expiries))
        for key, field in entries
    ]


def _generate_snapshots(rng):
    def random_snapshot_time():
        return _random_timestamp_string(
            rng,
            _random_boundary_time(rng, at("2026-09-19"), rng.choice([20, 7200]), 30),
        )

    keys = dict.fromkeys(
        (rng.choice(["snapshot"] * 9 + ["pinned"]), random_snapshot_time())
        for _ in range(160)
    )
    # TTLs are independent of snapshot age here, so live and expired snapshots are interleaved.
    ttls = [
        None,
        *(int(LOG_START.timestamp()) + hours * 3600 for hours in (1, 2, 3, 8, 9)),
    ]
    return [
        (
            *key,
            rng.randrange(99),
            3,
            None,
            0.25,
            [{"name": "click", "n": 1}],
            [],
            rng.choice(ttls),
        )
        for key in keys
    ]


def _generate_api_calls(rng):
    def random_time_bound():
        return rng.choice(
            [
                None,
                *(
                    _random_timestamp_string(
                        rng, _random_boundary_time(rng, at("2026-09-19"), step, 32)
                    )
                    for step in (20, 7200)
                ),
            ]
        )

    filters = [
        f"filter/{dimension}" for dimension in ("page", "user", "device", "type")
    ]
    endpoints = ["summary", "summary", "history", "history", *filters]
    return [
        (
            call_id,
            _random_boundary_time(rng, LOG_START - timedelta(hours=1), 900, 36),
            f"/analytics/{rng.choice(endpoints)}",
            rng.choice(rng.choice([PAGES, USER_IDS, DEVICES])),
            random_time_bound(),
            random_time_bound(),
            rng.choice([None, None, -1, 0, 1, 3, 10, 2**31 - 1]),
        )
        for call_id in range(500)
    ]
