"""Shared helpers for running landing jobs under a new base path and reading their output."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.functions.columns import ColumnTypes
from changequay.model import DATE, OP, SOURCE_MS, TABLE
from changequay.operators.landing import LandingOptions
from changequay.sources.landed import read_landed
from changequay.sources.layout import JobFolders, LandedFiles
from changequay.streaming.job import run_job
from changequay.streaming.sinks import csv_sink
from changequay.workspace import new_folder

WHOLE_LOG = "change_log"
"""The topic name used for checkpointing when a job reads all topics as a single stream."""

CHANGE_COLUMNS = {OP: "string", SOURCE_MS: "long", "id": "long"}


def build_landing_options(
    tables: Collection[str], column_types: ColumnTypes = CHANGE_COLUMNS, **settings: Any
) -> LandingOptions:
    """Build landing options that use ``column_types`` as the read schema for each of ``tables``."""
    return LandingOptions(
        tables, typed_columns=dict.fromkeys(tables, column_types), **settings
    )


def new_job_folders(spark: SparkSession) -> JobFolders:
    """Return the job folders for an initial run over the whole log, under a new base path."""
    return JobFolders(new_folder(spark, "landing"), WHOLE_LOG, "job1")


def run_landing_job(
    records: DataFrame,
    folders: JobFolders,
    options: LandingOptions,
    quarantine: bool = False,
) -> int:
    """Run the job with the standard CSV sink and return the number of batches."""
    return run_job(records, folders.checkpoint, csv_sink(folders, options, quarantine))


def read_landed_changes(spark: SparkSession, base: str) -> DataFrame:
    """Read the table, date, operation, source timestamp and id of every row landed under ``base``."""
    return read_landed(spark, LandedFiles(base), CHANGE_COLUMNS).select(
        TABLE, DATE, *CHANGE_COLUMNS
    )


def count_landed(
    spark: SparkSession, files: LandedFiles, partition_columns: Sequence[str]
) -> DataFrame:
    """Count the rows in the selected files as ``n_rows``, grouped by ``partition_columns``."""
    return (
        read_landed(spark, files, {})
        .groupBy(*partition_columns)
        .agg(F.count("*").alias("n_rows"))
    )
