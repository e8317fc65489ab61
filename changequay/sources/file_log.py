"""A Parquet-backed log of Kafka records, used as a topic archive or in place of a broker."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.functions.columns import require_column
from changequay.functions.times import day_start_ms
from changequay.model import RECORD_SCHEMA
from changequay.sources.filesystem import ANY_FILE_AGE
from changequay.sources.parquet_folders import read_parquet
from changequay.workspace import checkpoint

_LOG_APPEND_TIME = 1


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all records in a log as a batch DataFrame."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_log(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a log as a stream, optionally filtering by topic and limiting the files per micro-batch."""
    reader = spark.readStream.schema(RECORD_SCHEMA).options(**ANY_FILE_AGE)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    records = reader.parquet(f"{path[:-1]}[t]" if path.endswith(".parquet") else path)
    return records if topic is None else records.filter(F.col("topic") == topic)


def record_columns(df: DataFrame) -> list[Column]:
    """Return column expressions that cast ``df`` to the record schema, using null for missing columns."""
    input_columns = set(df.columns)
    return [
        (F.col(field.name) if field.name in input_columns else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in RECORD_SCHEMA
    ]


def as_records(df: DataFrame) -> DataFrame:
    """Conform ``df`` to the record schema. ``topic`` and ``value`` are required; other columns default to null."""
    require_column(df, "topic", "string")
    require_column(df, "value", "binary", "string")
    return df.select(record_columns(df))


def append_records(df: DataFrame, path: str) -> None:
    """Append records to a log. Values are preserved byte for byte, and tombstones stay null.

    If ``df`` has no ``kafka_offset`` column, assign partitions, offsets and arrival timestamps as a broker would.
    """
    if "kafka_offset" not in df.columns:
        df = _assign_partitions_and_offsets(df, path)
    as_records(df).write.mode("append").parquet(path)


def append_in_key_order(
    df: DataFrame, path: str, order: Sequence[str], n_partitions: int = 8
) -> None:
    """Append records hash-partitioned by ``kafka_key``, with offsets increasing by ``order``.

    The sort key must be unique. The sort is range-partitioned, so even one key's records can span multiple tasks.
    """
    partition = F.pmod(
        F.when(F.col("kafka_key").isNull(), F.hash(*order)).otherwise(
            F.hash("kafka_key")
        ),
        n_partitions,
    )
    sorted_df = checkpoint(df.withColumn("kafka_partition", partition)).orderBy(
        "kafka_partition", *order
    )
    append_records(
        _assign_timestamps_and_offsets(
            sorted_df, path, F.monotonically_increasing_id()
        ),
        path,
    )


def _assign_partitions_and_offsets(df: DataFrame, path: str) -> DataFrame:
    """Map each Spark partition to one Kafka partition, then assign timestamps and offsets."""
    index_in_partition = F.monotonically_increasing_id() % 2**33
    return _assign_timestamps_and_offsets(
        df.withColumn("kafka_partition", F.spark_partition_id()),
        path,
        index_in_partition,
    )


def _assign_timestamps_and_offsets(
    df: DataFrame, path: str, relative_offset: Column
) -> DataFrame:
    """Assign arrival timestamps and offsets above the log's current maximum. Offsets may have gaps."""
    last_offset = (
        read_parquet(df.sparkSession, path, RECORD_SCHEMA)
        .select(F.max("kafka_offset"))
        .first()[0]
    )
    return df.withColumns(
        {
            "kafka_offset": relative_offset
            + (0 if last_offset is None else last_offset + 1),
            "kafka_ts": F.current_timestamp(),
            "kafka_ts_type": F.lit(_LOG_APPEND_TIME),
        }
    )


def filter_by_arrival_date(
    records: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Filter records by UTC broker arrival date, from ``since`` (inclusive) to ``before`` (exclusive)."""
    if since is not None:
        records = records.filter(
            F.col("kafka_ts") >= F.timestamp_millis(F.lit(day_start_ms(since)))
        )
    if before is not None:
        records = records.filter(
            F.col("kafka_ts") < F.timestamp_millis(F.lit(day_start_ms(before)))
        )
    return records


def split_by_arrival(records: DataFrame, *split_dates: date) -> list[DataFrame]:
    """Split records into consecutive batches by arrival time, with a boundary at the start of each given date."""
    return [
        filter_by_arrival_date(records, since, before)
        for since, before in pairwise([None, *split_dates, None])
    ]
