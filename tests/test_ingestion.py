"""Test event validation, publishing and decoding. The malformed payloads and request bodies are synthetic."""

import json
import re

from pyspark.sql.functions import asc_nulls_first, lit, now

from clickloom.operators import ingestion, parsing
from clickloom.plans.ingestion import ingest_event_batches, stream_publish_events
from clickloom.schemas import EVENT_COLUMNS, EVENT_FIELDS, INGEST_REQUESTS_SCHEMA
from clickloom.sources.topics import KafkaTopics, TopicFolders, from_kafka, to_kafka
from tests.support import (
    add_input_file,
    at,
    collect_dicts,
    make_event_json,
    frame,
    make_log_df,
    collect_tuples,
)

EVENT = make_event_json()


def requests(endpoint, bodies, first_id=0):
    return [
        (request_id, at("12:00:00"), endpoint, body)
        for request_id, body in enumerate(bodies, first_id)
    ]


def test_payload_must_be_single_json_object_matching_schema(spark):
    valid = [
        EVENT,
        f" \n{EVENT}\t",
        make_event_json(user_id="", unknown=1, device=None),
        make_event_json(timestamp="soon"),
    ]
    invalid = [
        None,
        "",
        "null",
        f"[{EVENT}]",
        json.dumps(EVENT),
        EVENT[:-1],
        f"{EVENT} x",
        f"{EVENT},{EVENT}",
        f"{EVENT},0]",
        f"﻿{EVENT}",
        EVENT.replace('"', "'"),
        EVENT.replace("user_id", "User_Id"),
        EVENT.encode().replace(b'"u"', b'"\xff"'),
        make_event_json(user_id=7),
        make_event_json(event_type=None),
        make_event_json(session_id=False),
        make_event_json(metadata=[1]),
        make_event_json(metadata="{}"),
        make_event_json(metadata={"ratio": float("nan")}),
    ]
    parsed_df = parsing.parse_records(make_log_df(spark, valid + invalid)).orderBy(
        "record_offset"
    )
    assert collect_tuples(parsed_df.select("is_valid", "event_type")) == [
        (True, "click")
    ] * 4 + [(False, None)] * len(invalid)


def test_invalid_records_retain_payload_and_all_validation_errors(spark):
    invalid_payload = json.dumps({"user_id": 7, "event_type": "click", "metadata": []})
    classified_df = parsing.classify_records(
        make_log_df(spark, [EVENT, invalid_payload, "{", "3"]), ["user_id"]
    )
    actual = [
        (row["payload"], [tuple(error.values()) for error in row["faults"] or []])
        for row in collect_dicts(
            classified_df.orderBy(asc_nulls_first("record_offset"))
        )
    ]
    assert actual == [
        (None, []),
        (
            invalid_payload.encode(),
            [
                ("user_id", "wrong_type"),
                ("timestamp", "missing"),
                ("metadata", "wrong_type"),
            ],
        ),
        (b"{", [("$", "malformed")]),
        (b"3", [("$", "not_object")]),
    ]


def test_rejects_entire_batch_when_any_element_is_invalid(spark):
    expected_by_body = {
        f"[{EVENT},{EVENT}]": ("sent", 2),
        "[]": ("sent", 0),
        EVENT: ("invalid", 0),
        f"[{EVENT},null]": ("invalid", 0),
        f"[{EVENT},[{EVENT}]]": ("invalid", 0),
        f"[{EVENT},{json.dumps(EVENT)}]": ("invalid", 0),
        f"[{EVENT},]": ("invalid", 0),
        f"[{EVENT}]]": ("invalid", 0),
        f"[{EVENT},{make_event_json(event_type='menu/open')}]": ("bad_topic", 0),
        f"[{make_event_json(event_type='menu/open')},7]": ("invalid", 0),
    }
    validated_df = ingestion.validate_requests(
        frame(
            spark, requests("/events/batch", expected_by_body), INGEST_REQUESTS_SCHEMA
        )
    )
    assert {
        row["body"]: (row["status"], len(row["events"]))
        for row in collect_dicts(validated_df)
    } == expected_by_body


def test_event_round_trips_through_kafka_rows(spark):
    metadata = {
        "z": {"amount": 32.0, "list": [1, None, "}"]},
        "größe": 10**30,
        "": '"quoted"',
    }
    input_fields = {
        "user_id": '\U0001f381 \\ " \0 }',
        "page_url": "/" + "x" * 6_000,
        "ip_address": "}}",
        "metadata": metadata,
    }
    body = make_event_json(**input_fields, unknown="dropped")
    outgoing_df = to_kafka(
        ingestion.build_outgoing_records(
            frame(spark, requests("/event", [body]), INGEST_REQUESTS_SCHEMA)
        )
    )
    incoming_df = from_kafka(
        outgoing_df.withColumns(
            {"partition": lit(0), "offset": lit(0), "timestamp": now()}
        )
    )

    expected_event = dict.fromkeys(EVENT_FIELDS) | json.loads(
        make_event_json(**input_fields)
    )
    payloads = {
        topic: json.loads(payload)
        for topic, payload in collect_tuples(incoming_df.select("topic", "payload"))
    }
    expected_receipt = {"status": "sent", "topic": "events.click", "event_count": 1}
    assert payloads == {
        "events.click": expected_event,
        "events-receipts": expected_receipt,
    }

    [(*string_fields, metadata_json, ts)] = collect_tuples(
        parsing.consumed_events(incoming_df).select(*EVENT_COLUMNS)
    )
    assert [*string_fields, json.loads(metadata_json), ts] == [
        *expected_event.values(),
        at("12:00:00"),
    ]


def test_kafka_subscribe_pattern_escapes_prefix(spark):
    pattern = KafkaTopics(spark, "broker.invalid:9092").read_options("shop.v2")[
        "subscribePattern"
    ]
    topics = [
        "shop.v2.click",
        "shop.v2.",
        "shopxv2.click",
        "shop.v2-receipts",
        "old.shop.v2.click",
    ]
    assert [topic for topic in topics if re.fullmatch(pattern, topic)] == topics[:2]


def test_rerun_publishes_only_new_requests(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    work_dir = str(tmp_path / "work")
    add_input_file(
        data_dir,
        "ingest_requests",
        requests("/events/batch", [f"[{EVENT},{EVENT}]", "[7]"]),
    )
    ingest_event_batches(spark, data_dir, work_dir=work_dir)
    add_input_file(
        data_dir,
        "ingest_requests",
        requests("/events/batch", [f"[{EVENT}]"], first_id=2),
    )
    receipts_df = ingest_event_batches(spark, data_dir, work_dir=work_dir)

    assert sorted(collect_tuples(receipts_df)) == [
        (0, "sent", 2),
        (1, "invalid", 0),
        (2, "sent", 1),
    ]
    records_df = TopicFolders(spark, f"{work_dir}/topics").read()
    published_df = ingestion.extract_published_events(records_df).select(
        "request_id", "element_no"
    )
    assert sorted(collect_tuples(published_df)) == [(0, 0), (0, 1), (2, 0)]
    assert collect_tuples(ingestion.extract_rejections(records_df)) == [
        (
            1,
            "/events/batch",
            "invalid",
            [{"member": "$", "problem": "not_object"}],
            "[7]",
        )
    ]


def test_partitions_output_by_topic_with_custom_prefix(spark, tmp_path):
    request_rows = requests(
        "/event",
        [
            EVENT,
            make_event_json(event_type="x" * 244),
            make_event_json(event_type="x" * 245),
        ],
    )
    add_input_file(
        tmp_path,
        "ingest_requests",
        request_rows + requests("/Event", [EVENT], first_id=3),
    )
    published_df = stream_publish_events(
        spark, str(tmp_path), work_dir=str(tmp_path / "work"), prefix="shop"
    )

    expected_topics = {"shop.click", "shop." + "x" * 244}
    assert {row["topic"] for row in collect_dicts(published_df)} == expected_topics
    partition_values = {
        path.name.removeprefix("topic=")
        for path in (tmp_path / "work/topics").glob("topic=*")
    }
    assert partition_values == expected_topics | {"shop-receipts", "shop-quarantine"}
    rejected_df = ingestion.extract_rejections(
        TopicFolders(spark, str(tmp_path / "work/topics")).read(), "shop"
    )
    assert sorted(collect_tuples(rejected_df.select("request_id", "reason"))) == [
        (2, "bad_topic"),
        (3, "unknown_endpoint"),
    ]
