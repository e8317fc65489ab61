"""Streaming jobs that read the stored log in micro-batches.

Results are independent of batch boundaries and record arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.functions.times import DAY_MS, MINUTE_MS
from changequay.model import POSITION_COLUMNS, TABLE
from changequay.operators.messages import parse_changes, value_bytes
from changequay.operators.replicas import ForeignKey
from changequay.operators.schema_audit import build_type_catalog
from changequay.plans.inputs import N_BATCHES, Inputs
from changequay.streaming import derived, replication
from changequay.streaming.job import StreamJob
from changequay.streaming.state import aggregate_job, append_job
from changequay.workspace import new_folder


def _run_to_completion(
    job: StreamJob, inputs: Inputs, restart: bool = False
) -> DataFrame:
    """Run a job to the end of the log; with ``restart``, stop halfway and resume from the checkpoint."""
    n_partitions = inputs.state_partitions()
    if restart:
        job.run(max_batches=N_BATCHES // 2, n_partitions=n_partitions)
    job.run(n_partitions=n_partitions)
    return job.read()


def stream_upsert_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into replicas of the registered tables and return each current row's non-null column count."""
    inputs = Inputs(spark, data_dir)
    job = replication.replicas_job(
        inputs.batches(), inputs.registered(), new_folder(spark, "replicas")
    )
    non_null_fields = F.map_filter(
        "payload", lambda _, value: ~F.is_variant_null(value)
    )
    return (
        _run_to_completion(job, inputs, restart=True)
        .withColumn("n_filled", F.size(non_null_fields))
        .drop("payload")
    )


def stream_deduplicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate changes to registered tables into an output log and return the keys of the written changes."""
    inputs = Inputs(spark, data_dir)
    deduplicated_df = derived.deduplicate_changes(inputs.batches(), inputs.registered())
    job = append_job(deduplicated_df, new_folder(spark, "deduplicated"))
    return _run_to_completion(job, inputs, restart=True).select(*derived.CHANGE_KEY)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per table in one-hour windows sliding every 15 minutes. Late changes update their windows."""
    inputs = Inputs(spark, data_dir)
    counts = derived.count_by_window(
        inputs.batches(), inputs.registered(), length="1 hour", slide="15 minutes"
    )
    return _run_to_completion(
        aggregate_job(counts, derived.WINDOW_KEY, new_folder(spark, "window-counts")),
        inputs,
    )


def stream_sessionize_changes(
    spark: SparkSession, data_dir: str, gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Group each row's changes into sessions so that a downstream refresh runs once per session."""
    inputs = Inputs(spark, data_dir)
    slots = derived.aggregate_activity_slots(
        inputs.batches(), inputs.registered(), gap_ms
    )
    job = aggregate_job(slots, derived.SLOT_KEY, new_folder(spark, "activity"))
    return derived.sessionize_slots(_run_to_completion(job, inputs), gap_ms)


def stream_join_tables(
    spark: SparkSession, data_dir: str, within_ms: int = DAY_MS
) -> DataFrame:
    """Match new shipments to payments made within ``within_ms`` using a stream-stream interval join."""
    inputs = Inputs(spark, data_dir)
    joined_df = (
        derived.interval_join_inserts(
            inputs.batches(),
            ForeignKey("payments", "shipment_id", "shipments"),
            within_ms,
        )
        .toDF("shipment_id", "booked_ms", "payment_id", "paid_ms")
        .withColumn("wait_ms", F.col("paid_ms") - F.col("booked_ms"))
    )
    return _run_to_completion(
        append_job(joined_df, new_folder(spark, "paid-shipments")), inputs
    )


def stream_maintained_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain active payment counts and totals by currency and stage, applying updates and deletes."""
    inputs = Inputs(spark, data_dir)
    folder = new_folder(spark, "totals")
    job = replication.totals_job(
        inputs.batches(), "payments", ["currency", "stage"], "amount_cents", folder
    )
    return _run_to_completion(job, inputs, restart=True).withColumnsRenamed(
        {"n_rows": "n_payments", "total": "total_cents"}
    )


def stream_maintained_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a materialized join of active shipments and current account values as both tables change."""
    inputs = Inputs(spark, data_dir)
    foreign_key = ForeignKey("shipments", "account_id", "accounts")
    account_columns = {"name": "string", "tier": "string", "balance": "double"}
    exports = inputs.exports(foreign_key.table, foreign_key.target)
    folder = new_folder(spark, "shipment-view")
    job = replication.join_job(
        inputs.batches(),
        foreign_key,
        {"status": "string"},
        account_columns,
        exports,
        folder,
    )
    view = _run_to_completion(job, inputs, restart=True)
    return view.select(
        "id",
        "status",
        "account_id",
        F.col("is_joined").alias("has_account"),
        *account_columns,
    )


def stream_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a catalog of every column and JSON type observed per table, persisted across batches and runs."""
    inputs = Inputs(spark, data_dir)
    catalog = build_type_catalog(parse_changes(inputs.batches()))
    job = aggregate_job(
        catalog, [TABLE, "column_name", "json_type"], new_folder(spark, "catalog")
    )
    return _run_to_completion(job, inputs, restart=True)


def stream_split_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the multiplexed feed into one log per registered table and list the records in those logs."""
    inputs = Inputs(spark, data_dir)
    job = replication.split_job(
        inputs.batches(), inputs.registered(), new_folder(spark, "table-logs")
    )
    return _run_to_completion(job, inputs, restart=True).select(
        "target_topic", *POSITION_COLUMNS, value_bytes().alias("n_bytes")
    )
