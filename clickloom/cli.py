"""Clickstream analytics on Spark: publish requests, count events, read reports, and run jobs on stored tables."""

import inspect
import logging
import pkgutil
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from clickloom import plans
from clickloom.dashboard import Dashboard
from clickloom.functions.topics import DEFAULT_PREFIX
from clickloom.operators.retention import MINUTE_TTL_SECONDS
from clickloom.schemas import COUNTER_ENTRIES_SCHEMA, INGEST_REQUESTS_SCHEMA
from clickloom.session import build_session
from clickloom.sources.key_value import export_entries, redis_connector
from clickloom.sources.stores import LiveStore, snapshot_table
from clickloom.sources.tables import stream_files
from clickloom.sources.topics import KafkaTopics, TopicFolders, Topics
from clickloom.storage.workspace import release_scratch
from clickloom.streaming.analytics import AnalyticsJob, AnalyticsSettings, wall_clock
from clickloom.streaming.publisher import start_publisher

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session()
    try:
        options.command(spark, options)
    finally:
        release_scratch(spark)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in :mod:`clickloom.plans`, keyed by name."""
    modules = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if not module.ispkg
    )
    return {
        name: job
        for module in modules
        for name, job in _get_public_functions(import_module(module), module).items()
    }


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Validate ingest requests and publish their events to one topic per event type."""
    requests = stream_files(spark, options.requests, INGEST_REQUESTS_SCHEMA)
    checkpoint = f"{options.work_dir}/progress"
    start_publisher(
        requests,
        _open_topics(spark, options),
        checkpoint,
        options.prefix,
        options.interval,
    ).awaitTermination()


def _count(spark: SparkSession, options: Namespace) -> None:
    """Consume the event topics and update the counters and any optional sinks."""
    settings = AnalyticsSettings(
        topic_prefix=options.prefix,
        minute_lifetime=options.minute_lifetime or None,
        archive_path=options.archive,
        snapshot_path=options.snapshots,
        overview_path=options.overview,
        serving_path=options.serving,
        redis_url=options.redis,
    )
    job = AnalyticsJob(spark, options.work_dir, settings)
    if options.start_from:
        job.start_from(
            spark.read.schema(COUNTER_ENTRIES_SCHEMA).parquet(options.start_from)
        )
    records = _open_topics(spark, options).subscribe(options.prefix)
    if options.interval:
        job.start(records, options.interval).awaitTermination()
    else:
        job.catch_up(records)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a dashboard report on the counters maintained by 'count'."""
    now = wall_clock()
    snapshots = (
        snapshot_table(spark, options.snapshots).read() if options.snapshots else None
    )
    dashboard = Dashboard.of_store(_open_store(spark, options), now, snapshots)
    _write_result(options.function(dashboard, **_get_function_kwargs(options)), options)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the counters maintained by 'count' to Redis."""
    export_entries(
        _open_store(spark, options).entries(wall_clock()), redis_connector(options.url)
    )


def _fold(spark: SparkSession, options: Namespace) -> None:
    """Compact the counter batches written by 'count' into one, optimized for key lookups."""
    _open_store(spark, options).fold()


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a directory of Parquet tables."""
    _write_result(
        options.function(spark, options.data_dir, **_get_function_kwargs(options)),
        options,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    publish = add_command("publish", _publish)
    publish.add_argument(
        "requests", help="folder in which Parquet files of requests arrive"
    )
    publish.add_argument("--work-dir", required=True, help="where progress is kept")
    _add_stream_options(publish)

    count = add_command("count", _count)
    _add_store_options(count)
    _add_stream_options(count)
    count.add_argument("--archive", help="append the events to this archive")
    count.add_argument(
        "--snapshots", help="write a snapshot to this table after every batch"
    )
    count.add_argument(
        "--overview", help="publish the overview here, as JSON, after every batch"
    )
    count.add_argument(
        "--serving",
        help="copy the counters that each batch changed to this serving table",
    )
    count.add_argument(
        "--redis",
        metavar="URL",
        help="copy the counters that each batch changed to Redis",
    )
    count.add_argument("--start-from", help="exported counters to carry on from")

    report_subparsers = add_command("report", _report).add_subparsers(
        required=True, metavar="REPORT"
    )
    for name, method in _get_public_functions(Dashboard, Dashboard.__module__).items():
        report = _add_function_options(
            report_subparsers.add_parser(name, help=_summary(method)), method
        )
        _add_store_options(report)
        report.add_argument(
            "--snapshots", help="the snapshot table, which the history needs"
        )

    export = add_command("export", _export)
    export.add_argument("url", help="such as redis://localhost:6379")
    _add_store_options(export)

    _add_store_options(add_command("fold", _fold))

    job_subparsers = add_command("run", _run).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in sorted(discover_jobs().items()):
        run = _add_function_options(
            job_subparsers.add_parser(name, help=_summary(job)), job
        )
        run.add_argument("data_dir", help="folder of input tables")
    return parser


def _add_stream_options(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    backend_group.add_argument(
        "--topics", metavar="FOLDER", help="topics as folders, instead of Kafka"
    )
    parser.add_argument(
        "--starting-offsets",
        default="earliest",
        help="where a first read of Kafka begins",
    )
    parser.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="topic prefix (default: %(default)s)"
    )
    parser.add_argument(
        "--interval",
        help="time between batches, like '30 seconds' (default: stop once caught up)",
    )


def _add_store_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--work-dir",
        required=True,
        help="where 'count' keeps its progress and counters",
    )
    ttl_help = "seconds that a minute outlives its last write, or 0 for ever (default: %(default)s)"
    parser.add_argument(
        "--minute-lifetime", type=int, default=MINUTE_TTL_SECONDS, help=ttl_help
    )


def _add_function_options(
    parser: ArgumentParser, function: Callable[..., DataFrame]
) -> ArgumentParser:
    """Add ``--output`` and a CLI option for each of the function's keyword-only parameters."""
    parser.description = function.__doc__
    parser.set_defaults(function=function)
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing JSON lines",
    )
    for param in _get_keyword_only_params(function):
        param_type = (
            get_args(param.annotation)[0]
            if isinstance(param.annotation, UnionType)
            else param.annotation
        )
        if param_type is bool:
            parse_kwargs = {"action": "store_true"}
        elif get_origin(param_type) is Sequence:
            parse_kwargs = {"nargs": "+", "type": get_args(param_type)[0]}
        else:
            parse_kwargs = {"type": _CONVERTERS.get(param_type, param_type)}
        # Default dates only apply to the sample tables, so require an explicit value.
        required = param.default is param.empty or isinstance(param.default, date)
        help_text = None if required else f"default: {param.default}"
        option = "--" + param.name.replace("_", "-")
        parser.add_argument(
            option, default=SUPPRESS, required=required, help=help_text, **parse_kwargs
        )
    return parser


def _get_function_kwargs(options: Namespace) -> dict[str, object]:
    return {
        p.name: getattr(options, p.name)
        for p in _get_keyword_only_params(options.function)
        if p.name in options
    }


def _get_keyword_only_params(
    function: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(function).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _get_public_functions(
    obj: object, module: str
) -> dict[str, Callable[..., DataFrame]]:
    members = inspect.getmembers(obj, inspect.isfunction)
    return {
        name: member
        for name, member in members
        if member.__module__ == module and not name.startswith("_")
    }


def _summary(function: Callable[..., DataFrame]) -> str:
    return function.__doc__.splitlines()[0]


def _open_topics(spark: SparkSession, options: Namespace) -> Topics:
    if options.kafka:
        return KafkaTopics(spark, options.kafka, options.starting_offsets)
    return TopicFolders(spark, options.topics)


def _open_store(spark: SparkSession, options: Namespace) -> LiveStore:
    settings = AnalyticsSettings(minute_lifetime=options.minute_lifetime or None)
    return AnalyticsJob(spark, options.work_dir, settings).store


def _write_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
        return
    for (line,) in result.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)
