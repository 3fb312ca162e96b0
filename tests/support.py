"""Helpers to build small inputs and to compare results."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.plans import sql
from clickloom.schemas import EVENTS_SCHEMA, TOPIC_RECORDS_SCHEMA
from clickloom.sources.tables import SCHEMAS

JSON_COLUMNS = {"metadata", "payload"}

_BREAKDOWN = "array<struct<name: string, n: bigint>>"
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "breakdown": pa.list_(pa.struct([("name", pa.string()), ("n", pa.int64())])),
}


def at(text):
    """Parse an ISO string as a UTC timestamp. The date defaults to 2026-04-13."""
    return datetime.fromisoformat(
        text if "-" in text else f"2026-04-13T{text}"
    ).replace(tzinfo=UTC)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts using a flat Spark DDL schema. Dicts may omit columns."""
    columns = [
        column.split() for column in schema.replace(_BREAKDOWN, "breakdown").split(",")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_events_df(spark, rows):
    """Build an events DataFrame from dicts, with defaults for ``user_id``, ``event_type`` and ``session_id``."""
    return frame(
        spark,
        [
            {"user_id": "u", "event_type": "click", "session_id": "s", **row}
            for row in rows
        ],
        EVENTS_SCHEMA,
    )


def add_input_file(data_dir, table_name, rows):
    """Append a Parquet file to an input table to simulate a new batch arriving."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, SCHEMAS[table_name])
    )
    # Write to a hidden file and rename it, so a stream watching the directory never reads a partial file.
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def make_event_json(**members):
    """Return a valid event as a JSON string, with ``members`` overriding or adding fields."""
    return json.dumps(
        {
            "user_id": "u",
            "event_type": "click",
            "timestamp": "2026-04-13T12:00:00Z",
            **members,
        }
    )


def parse_exact_json(text):
    """Parse JSON with floats as decimals so that precision loss is detectable."""
    return json.loads(text, parse_float=Decimal)


def make_log_rows(payloads, first_offset=0, **columns):
    """Wrap payloads in records with consecutive offsets in a single topic partition."""
    common_fields = {
        "topic": "events.any",
        "partition_no": 0,
        "appended_at": at("12:00:00"),
        **columns,
    }
    return [
        {
            **common_fields,
            "record_offset": offset,
            "payload": payload.encode() if isinstance(payload, str) else payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_log_df(spark, payloads):
    return frame(spark, make_log_rows(payloads), TOPIC_RECORDS_SCHEMA)


def collect_dicts(result):
    """Collect rows as dicts, with map columns as dicts and timestamps in UTC."""
    return _to_arrow(result).to_pylist(maps_as_pydicts="strict")


def collect_tuples(result):
    return [tuple(row.values()) for row in collect_dicts(result)]


def bag(result):
    """Collect rows into a multiset for order-independent comparison."""
    table = _to_arrow(result)
    return _to_multiset(table.column_names, collect_tuples(table))


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir``. The query may reference the shared views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.execute(sql.inline_views(query))


def fetch_sql_rows(data_dir, query):
    return [
        tuple(map(_ensure_timezone, row))
        for row in run_duckdb_query(data_dir, query).fetchall()
    ]


def assert_matches_sql(result, data_dir, query):
    actual = _to_arrow(result)
    expected = run_duckdb_query(data_dir, query)
    assert actual.column_names == [column[0] for column in expected.description]
    assert bag(actual) == _to_multiset(actual.column_names, expected.fetchall())


def run_concurrently(request, spark, run_job):
    """Call ``run_job(session, name)`` for each selected test that uses the requesting fixture.

    Returns futures keyed by each test's ``name`` parameter. Jobs on small inputs are dominated by single-threaded
    query planning, so several run concurrently in separate Spark sessions.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    names = [
        test.callspec.params["name"]
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda name: run_job(spark.newSession(), name).toArrow(), name
            )
            for name in names
        }


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _to_multiset(columns, rows):
    return Counter(tuple(map(_normalize_value, columns, row)) for row in rows)


def _normalize_value(column, value):
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(
                parse_exact_json(value),
                sort_keys=True,
                default=lambda number: str(Fraction(number)),
            )
        except ValueError:
            return value
    return _ensure_timezone(value)


def _ensure_timezone(value):
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and not value.tzinfo
        else value
    )
