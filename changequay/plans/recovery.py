"""Recovery scenarios for the landing job: resume, catch-up, retry, backfill and repair."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changequay.execution import run_concurrently, repartition_small_scan, union_all
from changequay.functions.grouping import source_time_range_aggs
from changequay.model import DATE, POSITION_COLUMNS, SOURCE_MS, TABLE
from changequay.operators.landed_upkeep import require_empty_target
from changequay.operators.landing import LandingOptions, land_batch, read_quarantine
from changequay.operators.messages import parse_changes
from changequay.operators.repair import (
    backfill_tables,
    land_dates,
    repair_source_timestamps,
    overwrite_date_partitions,
)
from changequay.plans.inputs import N_BATCHES, Inputs
from changequay.plans.runs import (
    CHANGE_COLUMNS,
    WHOLE_LOG,
    count_landed,
    run_landing_job,
    read_landed_changes,
    build_landing_options,
    new_job_folders,
)
from changequay.sources.file_log import filter_by_arrival_date, split_by_arrival
from changequay.sources.landed import read_landed
from changequay.sources.layout import JobFolders, LandedFiles
from changequay.streaming.job import Sink, run_job
from changequay.streaming.replay import replay_deliveries
from changequay.streaming.sinks import csv_sink
from changequay.workspace import checkpoint, new_folder


def resume_under_new_job_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job under a new job id after each of three deliveries; each run lands only the new records."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    options = build_landing_options(inputs.registered())
    deliveries = split_by_arrival(inputs.log(), date(2025, 3, 12), date(2025, 3, 22))
    for run_no, stream in enumerate(replay_deliveries(deliveries), start=1):
        run_landing_job(stream, replace(folders, job_id=f"job{run_no}"), options)
    return (
        read_landed(spark, LandedFiles(folders.base), {"id": "long", SOURCE_MS: "long"})
        .groupBy("job_id", TABLE, DATE)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            *source_time_range_aggs(),
        )
    )


def rerun_with_nothing_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job twice on the same log, and count total and added rows per registered table after each run."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    options = LandingOptions(inputs.registered())
    tables = inputs.table("table_registry").select(F.col("table_name").alias(TABLE))
    counts_by_run = []
    for run_no in (1, 2):
        run_landing_job(inputs.stream(), folders, options)
        counts = tables.join(
            checkpoint(count_landed(spark, LandedFiles(folders.base), [TABLE])),
            TABLE,
            "left",
        )
        counts_by_run.append(
            counts.select(F.lit(run_no).alias("run_no"), "*").fillna(0)
        )
    previous_count = F.lag("n_rows", default=0).over(
        Window.partitionBy(TABLE).orderBy("run_no")
    )
    return union_all(counts_by_run).withColumn(
        "n_added", F.col("n_rows") - previous_count
    )


def catch_up_in_bounded_batches(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Land the log in bounded micro-batches, restarting after the second, and read accounts across header versions."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    columns = {
        **CHANGE_COLUMNS,
        "balance": "double",
        **dict.fromkeys(("fax", "locale", "name", "tier"), "string"),
    }
    sink = csv_sink(
        folders,
        LandingOptions(inputs.registered(), typed_columns={"accounts": columns}),
    )
    backlog = inputs.batches(n_batches)
    run_job(backlog, folders.checkpoint, sink, max_batches=2)
    run_job(backlog, folders.checkpoint, sink)
    return read_landed(
        spark, LandedFiles(folders.base, table="accounts"), columns
    ).select(DATE, *columns)


def land_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the write and the checkpoint commit for each topic, then retry without duplicates."""
    inputs = Inputs(spark, data_dir)
    base = new_folder(spark, "landing")
    options = build_landing_options(inputs.registered())

    def land_topic(topic: str) -> None:
        folders = JobFolders(base, topic, "job1")
        sink = csv_sink(folders, options, exactly_once=True)
        _simulate_failure_after_write(inputs.stream(topic), folders, sink)
        run_job(inputs.stream(topic), folders.checkpoint, sink)

    run_concurrently(spark, land_topic, inputs.topics())
    return read_landed_changes(spark, base)


def _simulate_failure_after_write(
    records: DataFrame, folders: JobFolders, sink: Sink
) -> None:
    written_batch_ids = []

    def failing_sink(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        written_batch_ids.append(batch_id)
        raise RuntimeError(
            "failure drill: the tables are written but progress is not recorded"
        )

    try:
        run_job(records, folders.checkpoint, failing_sink)
    except StreamingQueryException:
        if not written_batch_ids:
            raise


def redrive_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair source timestamps of quarantined changes, land them under job id ``redrive``, and list each repair."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    options = build_landing_options(inputs.registered())
    run_landing_job(inputs.stream(), folders, options, quarantine=True)
    rejected = read_quarantine(spark, folders.quarantine).filter(
        F.col("reason") == "bad_timestamp"
    )
    repaired = checkpoint(repair_source_timestamps(rejected))
    report = land_batch(repaired, replace(folders, job_id="redrive").output, options)
    if sum(report.landed.values()) != report.n_records:
        raise RuntimeError(f"not every repaired message has landed: {report}")
    return parse_changes(repaired).select(
        *POSITION_COLUMNS, TABLE, "repair", SOURCE_MS, DATE
    )


def backfill_new_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "audit_trail",
    registered_on: date = date(2025, 3, 17),
) -> DataFrame:
    """Register a table between two runs, backfill its earlier changes, and count rows by job id, table and date."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    registered_tables = inputs.registered()
    pre_registration, post_registration = split_by_arrival(inputs.log(), registered_on)
    streams = replay_deliveries([pre_registration, post_registration])
    run_landing_job(next(streams), folders, LandingOptions(registered_tables))
    run_landing_job(
        next(streams),
        replace(folders, job_id="job2"),
        LandingOptions([*registered_tables, table]),
    )
    if table not in registered_tables:
        backfill_tables(
            pre_registration,
            replace(folders, job_id="backfill").output,
            LandingOptions([table]),
        )
    return count_landed(spark, LandedFiles(folders.base), ["job_id", TABLE, DATE])


def land_date_range(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    job_id: str = "relanded",
    first: date = date(2025, 3, 13),
    last: date = date(2025, 3, 14),
) -> DataFrame:
    """Land a date range from the full log under an unused job id, leaving existing data in ``base`` unchanged."""
    inputs = Inputs(spark, data_dir)
    folders = JobFolders(base or new_folder(spark, "landing"), WHOLE_LOG, job_id)
    require_empty_target(spark, files := LandedFiles(folders.base, job_id))
    land_dates(
        inputs.records(),
        folders.output,
        LandingOptions(inputs.registered()),
        first,
        last,
    )
    return count_landed(spark, files, ["job_id", TABLE, DATE])


def reland_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 13),
    last: date = date(2025, 3, 14),
) -> DataFrame:
    """Land records received by the end of a date range, then overwrite its partitions to include late arrivals."""
    inputs = Inputs(spark, data_dir)
    folders = new_job_folders(spark)
    options = build_landing_options(inputs.registered())
    files = LandedFiles(folders.base)
    land_batch(
        repartition_small_scan(
            filter_by_arrival_date(inputs.log(), before=last + date.resolution)
        ),
        folders.output,
        options,
    )
    counts_before = checkpoint(
        count_landed(spark, files, [TABLE, DATE]).withColumnRenamed(
            "n_rows", "n_before"
        )
    )
    overwrite_date_partitions(inputs.records(), folders, options, first, last)
    return (
        read_landed(spark, files, {"id": "long"})
        .groupBy(TABLE, DATE)
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"))
        .join(counts_before, [TABLE, DATE], "left")
        .fillna(0)
    )
