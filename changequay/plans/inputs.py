"""Input tables for the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changequay.execution import collect_bounded, repartition_small_scan
from changequay.sources.file_log import read_log, stream_log
from changequay.sources.registry import (
    DeclaredSchema,
    get_declared_schemas,
    get_registered_tables,
)
from changequay.streaming.replay import stream_in_batches

FIRST_DAY = date(2025, 3, 3)
"""Snapshot date of the extracts and start date of the log."""
LAST_DAY = date(2025, 3, 30)
N_BATCHES = 4
STATE_PARTITIONS = "spark.changequay.statePartitions"

_EXTRACTS = {
    "accounts": "account_extract",
    "shipments": "shipment_extract",
    "devices": "device_extract",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for an input folder with one ``<name>.parquet`` file or folder per table.

    - ``change_log``: broker records from all topics, in the record schema.
    - ``table_registry``: ``table_name`` and ``retention_days`` of the tables to land.
    - ``declared_columns``: schemas declared by downstream readers.
    - ``account_extract``, ``shipment_extract``, ``device_extract``: exports of source tables.
    - ``landed_lines``: files landed before the log begins, one row per physical line.
    - ``recent_landed_lines``: files landed from the log, in the same format.
    - ``job_runs``: the scheduler's run history.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table from Parquet."""
        return self.spark.read.parquet(self.path(name))

    def log(self) -> DataFrame:
        """Read the change log without repartitioning."""
        return read_log(self.spark, self.path("change_log"))

    def records(self) -> DataFrame:
        """Read the change log, repartitioning a small scan across cores for jobs that parse every message."""
        return repartition_small_scan(self.log())

    def stream(self, topic: str | None = None) -> DataFrame:
        """Read the change log as a stream, optionally filtered to one topic."""
        return stream_log(self.spark, self.path("change_log"), topic)

    def batches(self, n_batches: int = N_BATCHES) -> DataFrame:
        """Read the change log as a stream split into micro-batches."""
        return stream_in_batches(self.spark, self.path("change_log"), n_batches)

    def state_partitions(self) -> int:
        """Return the ``STATE_PARTITIONS`` setting (default: one per core). A checkpoint keeps its first run's value."""
        return int(
            self.spark.conf.get(
                STATE_PARTITIONS, str(self.spark.sparkContext.defaultParallelism)
            )
        )

    def topics(self) -> list[str]:
        """Return the distinct topics in the change log, sorted by name."""
        return sorted(
            row.topic
            for row in collect_bounded(self.log().select("topic").distinct(), "topics")
        )

    def registered(self) -> list[str]:
        """Return the names of the tables registered for landing."""
        return get_registered_tables(
            self.spark.read.schema("table_name string").parquet(
                self.path("table_registry")
            )
        )

    def declared(self) -> dict[str, DeclaredSchema]:
        """Return the declared schemas, keyed by table name."""
        return get_declared_schemas(self.table("declared_columns"))

    def export(self, table: str) -> DataFrame:
        """Read the extract of a source table."""
        return self.table(_EXTRACTS[table])

    def exports(self, *tables: str) -> dict[str, DataFrame]:
        """Return the extracts of the given source tables, keyed by table name."""
        return {table: self.export(table) for table in tables}
