"""Land the unread changes of one topic as CSV folders by table and source date, then stop."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changequay.functions.csv_fields import READABLE_TYPES
from changequay.operators.landing import LandingOptions
from changequay.sources.file_log import stream_log
from changequay.sources.kafka import stream_topic
from changequay.sources.layout import JobFolders
from changequay.sources.registry import get_declared_schemas, get_registered_tables
from changequay.streaming.job import Sink, run_job
from changequay.streaming.offsets import with_offset_ledger
from changequay.streaming.sinks import (
    JobSettings,
    csv_sink,
    message_sink,
    message_count_sink,
)

_BROKER_PATTERN = re.compile(r" *(\w+://)?[^/]+:\d+")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the job, blocking until it finishes."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        folders = JobFolders(args.base, args.topic, args.job_id)
    except ValueError as error:
        parser.error(str(error))
    if args.sink == "csv" and not (args.table or args.registry):
        parser.error("the csv sink needs --table or --registry")
    if any(type_name not in READABLE_TYPES for *_, type_name in args.typed_column):
        parser.error(
            f"the type of a --typed-column is one of {', '.join(READABLE_TYPES)}"
        )

    spark = (
        spark
        or SparkSession.builder.appName(
            f"changequay {args.topic} {args.job_id}"
        ).getOrCreate()
    )
    sink = _build_sink(spark, args, folders)
    if args.allow_expired:
        sink = with_offset_ledger(sink, folders)
    run_job(_read_source(spark, args), folders.checkpoint, sink, args.max_batches)


def run() -> None:
    """Run ``main`` as a standalone process, logging the outcome of each batch."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changequay").setLevel(logging.INFO)
    main()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="changequay", description=__doc__)
    add = parser.add_argument
    add("source", help="brokers as host:port,host:port, or the path of a file log")
    add("topic", help="the topic to read; progress is kept in BASE/TOPIC/checkpoint")
    add("base", help="the folder for data and progress")
    add("job_id", help="data goes to BASE/JOB_ID")
    add(
        "sink",
        help="csv, tally, or module:function, which gets each batch, its id and, if it asks for them, settings",
    )
    add("--table", action="append", default=[], help="a table to land; may be repeated")
    add(
        "--registry",
        metavar="PATH",
        help="a Parquet table whose table_name column lists the tables to land",
    )
    add(
        "--declared-columns",
        metavar="PATH",
        help="a Parquet table of declared schemas to land with",
    )
    add(
        "--typed-column",
        action="append",
        default=[],
        nargs=3,
        metavar=("TABLE", "NAME", "TYPE"),
        help="a text in this column keeps its quotes if it would pass for that type",
    )
    add(
        "--time-zone", default="UTC", help="the zone of the date folders (default: UTC)"
    )
    add(
        "--lossless",
        action="store_true",
        help="keep padded and empty strings as they are",
    )
    add(
        "--by-source",
        action="store_true",
        help="add folders for the source database and schema",
    )
    add(
        "--quarantine",
        action="store_true",
        help="keep rejected messages in BASE/TOPIC/quarantine",
    )
    add(
        "--exactly-once",
        action="store_true",
        help="leave no row twice when a failed batch is replayed",
    )
    add(
        "--allow-expired",
        action="store_true",
        help="go on past expired records; log offsets in BASE/TOPIC/offsets",
    )
    add(
        "--batch-size",
        type=int,
        metavar="N",
        help="at most N records (brokers) or files (file log) per batch",
    )
    add("--max-batches", type=int, metavar="N", help="stop after N batches")
    add(
        "--kafka-option",
        action="append",
        default=[],
        nargs=2,
        metavar=("KEY", "VALUE"),
        help="for the connector",
    )
    return parser


def _read_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not all(
        _BROKER_PATTERN.fullmatch(address) for address in args.source.split(",")
    ):
        return stream_log(spark, args.source, args.topic, args.batch_size)
    options = {
        "failOnDataLoss": str(not args.allow_expired).lower(),
        **dict(args.kafka_option),
    }
    return stream_topic(spark, args.source, args.topic, args.batch_size, options)


def _build_sink(
    spark: SparkSession, args: argparse.Namespace, folders: JobFolders
) -> Sink:
    if args.sink == "tally":
        return message_count_sink(f"{folders.output}/tallies/{folders.topic}")
    options = _build_landing_options(spark, args)
    if args.sink == "csv":
        return csv_sink(folders, options, args.quarantine, args.exactly_once)
    handler = pkgutil.resolve_name(args.sink)
    if "settings" in inspect.signature(handler).parameters:
        handler = partial(handler, settings=JobSettings(args.source, folders, options))
    return message_sink(handler)


def _build_landing_options(
    spark: SparkSession, args: argparse.Namespace
) -> LandingOptions:
    typed_columns: dict[str, dict[str, str]] = {}
    for table, column_name, type_name in args.typed_column:
        typed_columns.setdefault(table, {})[column_name] = type_name
    return LandingOptions(
        tables=[
            *args.table,
            *(
                get_registered_tables(spark.read.parquet(args.registry))
                if args.registry
                else []
            ),
        ],
        declared=(
            get_declared_schemas(spark.read.parquet(args.declared_columns))
            if args.declared_columns
            else {}
        ),
        time_zone=args.time_zone,
        lossless=args.lossless,
        by_source=args.by_source,
        typed_columns=typed_columns,
    )
