"""Replay stored records into streaming jobs, as incremental deliveries or size-limited micro-batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from changequay.model import POSITION_COLUMNS
from changequay.sources.file_log import append_records, read_log, stream_log
from changequay.workspace import new_folder


def replay_deliveries(deliveries: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Append the deliveries in order to a single new file log, yielding a stream of the log after each append.

    Running a job on each stream with the same checkpoint simulates a topic that grows between runs.
    """
    spark = deliveries[0].sparkSession
    path = new_folder(spark, "growing-log")
    for records in deliveries:
        append_records(records, path)
        yield stream_log(spark, path)


def stream_in_batches(spark: SparkSession, path: str, n_batches: int) -> DataFrame:
    """Stream a file log, rate-limited to produce ``n_batches`` or slightly more if it has enough records.

    Batches consist of whole files, so a log with too few files is first copied into smaller ones.
    """
    records = read_log(spark, path)
    if len(records.inputFiles()) < n_batches:
        n_partitions = n_batches * spark.sparkContext.defaultParallelism
        if records.rdd.getNumPartitions() < n_partitions:
            records = records.repartitionByRange(
                n_partitions, "kafka_ts", *POSITION_COLUMNS
            )
        path = new_folder(spark, "sliced-log")
        append_records(records, path)
    n_files = len(read_log(spark, path).inputFiles())
    return stream_log(spark, path, max_files_per_batch=max(1, n_files // n_batches))
