"""Read and write Kafka topics. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.sources.file_log import as_records

MAX_RECORDS_PER_TASK = 1_000_000

_KAFKA_COLUMN_MAPPING = {
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_ts",
    "timestampType": "kafka_ts_type",
    "key": "kafka_key",
}


def stream_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    max_records_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic on a comma-separated list of brokers and return a stream with the record schema.

    Without a checkpoint the stream starts at the earliest offset. High-volume partitions are split
    across tasks. ``options`` are passed to the connector and override these defaults; pass
    ``failOnDataLoss=false`` to resume after records have expired.
    """
    default_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": str(MAX_RECORDS_PER_TASK),
    }
    if max_records_per_batch is not None:
        default_options["maxOffsetsPerTrigger"] = str(max_records_per_batch)
    stream = (
        spark.readStream.format("kafka")
        .options(**{**default_options, **(options or {})})
        .load()
    )
    return as_records(stream.withColumnsRenamed(_KAFKA_COLUMN_MAPPING))


def publish_records(
    df: DataFrame, brokers: str, options: Mapping[str, str] | None = None
) -> None:
    """Publish each row to the topic in its ``topic`` column, with its key if present. Tombstones stay null."""
    (
        as_records(df)
        .select("topic", F.col("kafka_key").alias("key"), "value")
        .write.format("kafka")
        .mode("append")
        .options(**{"kafka.bootstrap.servers": brokers, **(options or {})})
        .save()
    )
