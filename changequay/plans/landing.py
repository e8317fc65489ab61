"""Variants of the landing job, each of which consumes the log and reads back the output files.

A *registered change* is a change to a table in the registry. Identical messages are not deduplicated.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay import cli
from changequay.execution import run_concurrently, session_settings
from changequay.functions.columns import ColumnTypes, concat_sorted_distinct
from changequay.functions.grouping import source_time_range_aggs
from changequay.functions.json_values import parse_json_fields
from changequay.functions.times import utc_date
from changequay.model import DATE, OP, POSITION_COLUMNS, SOURCE_MS, TABLE
from changequay.operators.landing import RESCUED, LandingOptions, read_quarantine
from changequay.operators.messages import decode_value
from changequay.operators.repair import reconcile_with_log
from changequay.plans.inputs import Inputs
from changequay.plans.runs import (
    CHANGE_COLUMNS,
    run_landing_job,
    read_landed_changes,
    build_landing_options,
    new_job_folders,
)
from changequay.sources.file_log import split_by_arrival
from changequay.sources.landed import read_landed
from changequay.sources.layout import SOURCE_LEVELS, JobFolders, LandedFiles
from changequay.streaming.archive import archive_messages, build_archive_report
from changequay.streaming.job import run_job, start_job
from changequay.streaming.replay import replay_deliveries
from changequay.streaming.sinks import csv_sink, read_message_counts, message_count_sink
from changequay.workspace import new_folder


def _land_and_read(
    inputs: Inputs, options: LandingOptions, columns: ColumnTypes
) -> DataFrame:
    folders = new_job_folders(inputs.spark)
    run_landing_job(inputs.stream(), folders, options)
    files = LandedFiles(folders.base, outer_levels=options.outer_levels)
    return read_landed(inputs.spark, files, columns, options.lossless)


def land_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the full log in one run and read back the output, one row per registered change."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    run_landing_job(
        inputs.stream(), folders, build_landing_options(inputs.registered())
    )
    return read_landed_changes(spark, folders.base)


def land_from_command_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing CLI once per topic, as a scheduler would, and return each partition's row count and header."""
    inputs = Inputs(spark, data_dir)
    base = new_folder(spark, "landing")
    log_path = inputs.path("change_log")
    registry_path = inputs.path("table_registry")

    def land_topic(topic: str) -> None:
        cli.main(
            [log_path, topic, base, f"job_{topic}", "csv", "--registry", registry_path],
            spark,
        )

    run_concurrently(spark, land_topic, inputs.topics())
    rows = read_landed(spark, LandedFiles(base), {}, with_header=True)
    return rows.groupBy("job_id", TABLE, DATE).agg(
        F.count("*").alias("n_rows"), F.min("header").alias("header")
    )


def fan_in_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all topics into shared tables with one checkpoint per topic, and return the combined payments."""
    inputs = Inputs(spark, data_dir)
    base = new_folder(spark, "landing")
    columns = {
        OP: "string",
        SOURCE_MS: "long",
        "account_id": "long",
        "amount_cents": "long",
        "bank_ref": "decimal",
        "currency": "string",
        "id": "long",
        "shipment_id": "long",
        "stage": "string",
    }
    options = LandingOptions(inputs.registered(), typed_columns={"payments": columns})
    for topic in inputs.topics():
        run_landing_job(inputs.stream(topic), JobFolders(base, topic, "job1"), options)
    return read_landed(spark, LandedFiles(base, table="payments"), columns).select(
        *columns, TABLE, DATE
    )


def custom_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with a custom batch sink that counts messages and characters by table instead of landing CSV."""
    folders = new_job_folders(spark)
    run_job(
        Inputs(spark, data_dir).stream(),
        folders.checkpoint,
        message_count_sink(folders.output),
    )
    return read_message_counts(spark, folders.output)


def sink_with_job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each topic's raw messages by table with a CLI-specified sink, and report the settings it received."""
    inputs = Inputs(spark, data_dir)
    base = new_folder(spark, "archive")
    log_path = inputs.path("change_log")
    registry_path = inputs.path("table_registry")
    sink_spec = f"{archive_messages.__module__}:{archive_messages.__name__}"

    def archive_topic(topic: str) -> None:
        cli.main(
            [
                log_path,
                topic,
                base,
                f"job_{topic}",
                sink_spec,
                "--registry",
                registry_path,
            ],
            spark,
        )

    run_concurrently(spark, archive_topic, inputs.topics())
    relative_paths = {
        name: F.substr(name, F.lit(len(base) + 2))
        for name in ("data_folder", "checkpoint_folder")
    }
    return build_archive_report(spark, base).withColumns(relative_paths)


def land_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land with quarantine enabled, and return each rejected message with its log position and rejection reason."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    run_landing_job(
        inputs.stream(), folders, LandingOptions(inputs.registered()), quarantine=True
    )
    return decode_value(
        read_quarantine(spark, folders.quarantine), *POSITION_COLUMNS, "reason"
    )


def land_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the declared tables with fixed schemas, and return each row with the keys in its rescued data column."""
    inputs = Inputs(spark, data_dir)
    schemas = inputs.declared()
    options = LandingOptions(
        [table for table in inputs.registered() if table in schemas], declared=schemas
    )
    rows = _land_and_read(inputs, options, {**CHANGE_COLUMNS, RESCUED: "string"})
    return rows.select(
        TABLE,
        DATE,
        *CHANGE_COLUMNS,
        concat_sorted_distinct(F.json_object_keys(RESCUED)).alias("rescued_keys"),
    )


def land_nested_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land devices with objects and arrays serialized as JSON strings, then parse the nested values back."""
    columns = {
        **CHANGE_COLUMNS,
        "battery": "string",
        "spot": "string",
        "tags": "string",
    }
    options = build_landing_options(
        ["devices"], {**columns, "spot": "nested", "tags": "nested"}, lossless=True
    )
    rows = _land_and_read(Inputs(spark, data_dir), options, columns)
    spot = parse_json_fields(F.col("spot"), "x double, y double")
    tags = parse_json_fields(F.col("tags"), "array<string>")
    return rows.select(
        DATE,
        *CHANGE_COLUMNS,
        "battery",
        spot["x"].alias("spot_x"),
        spot["y"].alias("spot_y"),
        F.array_size(tags).alias("n_tags"),
        F.array_join(tags, "|").alias("tags"),
    )


def land_lossless_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land shipments in lossless mode so that free-text notes round-trip unchanged."""
    columns = {**CHANGE_COLUMNS, "note": "string"}
    rows = _land_and_read(
        Inputs(spark, data_dir),
        build_landing_options(["shipments"], lossless=True),
        columns,
    )
    return rows.select(DATE, *columns)


def land_by_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition by source database and schema to separate same-named tables, and count rows and ids per partition."""
    inputs = Inputs(spark, data_dir)
    rows = _land_and_read(
        inputs,
        build_landing_options(inputs.registered(), by_source=True),
        {"id": "long"},
    )
    count_aggs = F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids")
    return rows.groupBy(*SOURCE_LEVELS, TABLE, DATE).agg(*count_aggs)


def land_in_caller_zone(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Land with partition dates in the caller's time zone, and report each partition's source timestamp range."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    sink = csv_sink(folders, LandingOptions(inputs.registered(), time_zone=time_zone))
    query = start_job(inputs.stream(), folders.checkpoint, sink)
    query.awaitTermination()
    rows = read_landed(spark, LandedFiles(folders.base), {SOURCE_MS: "long"})
    return rows.groupBy(TABLE, DATE).agg(
        F.count("*").alias("n_rows"), *source_time_range_aggs()
    )


def land_under_session_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land three deliveries, each using a different session time zone, and count rows whose date differs from UTC."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    options = LandingOptions(inputs.registered(), time_zone=None)
    streams = replay_deliveries(
        split_by_arrival(inputs.log(), date(2025, 3, 12), date(2025, 3, 22))
    )
    for run_no, time_zone in enumerate(
        ("America/Los_Angeles", "Asia/Kolkata", "Europe/Berlin"), start=1
    ):
        stream = next(streams)
        with session_settings(spark, {"spark.sql.session.timeZone": time_zone}):
            run_landing_job(stream, replace(folders, job_id=f"job{run_no}"), options)
    n_shifted = F.count_if(utc_date(F.col(SOURCE_MS)) != F.col(DATE)).alias("n_shifted")
    rows = read_landed(spark, LandedFiles(folders.base), {SOURCE_MS: "long"})
    return rows.groupBy("job_id", TABLE, DATE).agg(
        F.count("*").alias("n_rows"), n_shifted, *source_time_range_aggs()
    )


def verify_landing_against_log(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Reconcile ``base``, or a new run's output, with the log and report missing or extra rows by table and date."""
    inputs = Inputs(spark, data_dir)
    options = build_landing_options(inputs.registered())
    if base is None:
        run_landing_job(inputs.stream(), folders := new_job_folders(spark), options)
        base = folders.base
    return reconcile_with_log(inputs.records(), base, options)
