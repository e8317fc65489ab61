"""Track the offsets consumed by each run to detect skipped offsets after a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.operators.log_audit import PARTITION_KEY
from changequay.sources.layout import JobFolders
from changequay.sources.parquet_folders import append_parquet, read_parquet
from changequay.streaming.job import Sink
from changequay.streaming.sinks import exactly_once_sink

_LEDGER_SCHEMA = (
    "topic string, kafka_partition int, first_offset long, last_offset long, n_records long, "
    "job_id string, batch_id long"
)


def with_offset_ledger(sink: Sink, folders: JobFolders) -> Sink:
    """Wrap a sink to record each batch's offset range per partition after the sink succeeds."""

    def recording_sink(records: DataFrame, batch_id: int) -> None:
        offset_ranges = records.groupBy(*PARTITION_KEY).agg(
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            F.count("*").alias("n_records"),
            F.lit(folders.job_id).alias("job_id"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        records.persist()
        try:
            sink(records, batch_id)
            exactly_once_sink(
                append_parquet, folders.offsets, f"{folders.checkpoint}/ledger"
            )(offset_ranges, batch_id)
        finally:
            records.unpersist()

    return recording_sink


def report_skipped_offsets(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """Report, per partition, the last offset read by earlier runs, this job id's first offset and the gap.

    Gaps occur when records expire before being consumed, but also from log compaction and transaction markers.
    """
    ledger = read_parquet(spark, folders.offsets, _LEDGER_SCHEMA)
    is_current_job = F.col("job_id") == folders.job_id
    first_batch_id = ledger.filter(is_current_job).select(F.min("batch_id")).first()[0]
    if first_batch_id is not None:
        ledger = ledger.filter(is_current_job | (F.col("batch_id") < first_batch_id))
    last_read_offset = F.max(F.when(~is_current_job, F.col("last_offset")))
    resume_offset = F.min(F.when(is_current_job, F.col("first_offset")))
    return ledger.groupBy(*PARTITION_KEY).agg(
        last_read_offset.alias("last_read"),
        resume_offset.alias("resumed_at"),
        F.when(resume_offset <= last_read_offset, 0)
        .otherwise(resume_offset - last_read_offset - 1)
        .alias("n_skipped"),
        F.sum(F.when(is_current_job, F.col("n_records")).otherwise(0)).alias(
            "n_resumed"
        ),
    )
