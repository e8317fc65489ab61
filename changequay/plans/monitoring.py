"""Jobs that compute exact health metrics for the log and the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.functions.text import decode_utf8
from changequay.functions.times import HOUR_MS
from changequay.model import POSITION_COLUMNS, TABLE
from changequay.operators import feed_audit, log_audit, volumes
from changequay.operators.messages import parse_changes, value_bytes
from changequay.plans.inputs import FIRST_DAY, LAST_DAY, Inputs
from changequay.sources.file_log import append_records, read_log
from changequay.workspace import new_folder


def message_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per topic and day by outcome: tombstone, rejected (by reason) or valid for landing."""
    inputs = Inputs(spark, data_dir)
    return feed_audit.count_outcomes_by_day(inputs.records(), inputs.registered())


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables are landed, registered but never received, or received but discarded."""
    inputs = Inputs(spark, data_dir)
    return feed_audit.compute_table_coverage(
        inputs.records(), inputs.table("table_registry")
    )


def change_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creates, updates, deletes and affected rows per table and day, with table subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return feed_audit.rollup_operations(inputs.records(), inputs.registered())


def assemble_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions from changes across tables and partitions."""
    return feed_audit.summarize_transactions(Inputs(spark, data_dir).records())


def report_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late changes arrived for each table and date, so that readers know when a partition is complete."""
    inputs = Inputs(spark, data_dir)
    return feed_audit.compute_lateness_by_date(inputs.records(), inputs.registered())


def find_table_inactivity(
    spark: SparkSession, data_dir: str, longer_than_ms: int = 6 * HOUR_MS
) -> DataFrame:
    """Find periods in which a topic delivered no records for a registered table, including ongoing gaps."""
    inputs = Inputs(spark, data_dir)
    return feed_audit.find_delivery_gaps(
        inputs.records(), inputs.registered(), longer_than_ms
    )


def report_volume_anomalies(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Report hourly change volume per registered table, flagging counts far above or below that hour's baseline."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.table("table_registry").select(F.col("table_name").alias(TABLE))
    return volumes.detect_hourly_anomalies(
        parse_changes(inputs.records()), tables, first, last
    )


def run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog and record wait times for each scheduled run, plus the backlog still unread."""
    inputs = Inputs(spark, data_dir)
    return log_audit.compute_backlog_by_run(inputs.log(), inputs.table("job_runs"))


def report_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the stored log."""
    return log_audit.find_offset_gaps(Inputs(spark, data_dir).log())


def audit_delete_tombstone_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpaired delete events and tombstones. Dropping an unpaired tombstone loses the deletion."""
    return log_audit.find_unpaired_deletes(Inputs(spark, data_dir).records())


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew and the hottest key in each partition."""
    return log_audit.compute_partition_skew(Inputs(spark, data_dir).log())


def compact_log_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a log with only the latest record per key, so new consumers bootstrap quickly, and list its records."""
    compacted_path = new_folder(spark, "log")
    append_records(
        log_audit.compact_by_key(Inputs(spark, data_dir).log()), compacted_path
    )
    key_text = decode_utf8(F.col("kafka_key")).alias("key_text")
    return read_log(spark, compacted_path).select(
        *POSITION_COLUMNS, key_text, value_bytes().alias("n_bytes")
    )
