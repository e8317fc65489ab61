"""Sinks for the run-once job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.execution import repartition_small_scan
from changequay.model import TABLE_KEY
from changequay.operators.landing import LandingOptions, land_batch
from changequay.operators.messages import decode_value, drop_tombstones, tag_table
from changequay.sources.filesystem import publish_once
from changequay.sources.layout import JobFolders
from changequay.sources.parquet_folders import append_parquet, read_parquet
from changequay.streaming.job import Sink

_MESSAGE_COUNT_SCHEMA = (
    f"{TABLE_KEY} string, n_messages long, n_chars long, batch_id long"
)


@dataclass(frozen=True)
class JobSettings:
    """A job's startup configuration. ``folders`` holds the topic and job id, and ``options`` holds the tables."""

    source: str
    folders: JobFolders
    options: LandingOptions


def csv_sink(
    folders: JobFolders,
    options: LandingOptions,
    quarantine: bool = False,
    exactly_once: bool = False,
) -> Sink:
    """Create the default sink, which lands each batch as CSV under the job id.

    By default it appends directly, so replaying a partially failed batch writes duplicates for some
    tables. ``exactly_once`` prevents this at the cost of one extra move per file. With
    ``quarantine``, rejected messages are written to the topic's quarantine folder.
    """

    def write_batch(records: DataFrame, base: str) -> None:
        target = replace(folders, base=base)
        land_batch(
            repartition_small_scan(records),
            target.output,
            options,
            target.quarantine if quarantine else None,
        )

    if exactly_once:
        return exactly_once_sink(write_batch, folders.base, folders.checkpoint)
    return lambda records, _: write_batch(records, folders.base)


def exactly_once_sink(
    write: Callable[[DataFrame, str], object], target: str, checkpoint: str
) -> Sink:
    """Wrap ``write(batch, folder)`` in a sink that appends each batch to ``target`` exactly once.

    Batches are staged inside the checkpoint folder, so batch ids cannot collide across topics and
    staging is reset along with the checkpoint. Both folders must be on the same file system.
    The sink returns ``False`` for a replayed batch that it did not need to read again.
    """

    def sink(batch: DataFrame, batch_id: int) -> bool:
        return publish_once(
            batch.sparkSession,
            f"{checkpoint}/staged/{batch_id}",
            target,
            partial(write, batch),
        )

    return sink


def message_sink(handler: Sink) -> Sink:
    """Create a sink that calls ``handler`` with each batch's decoded ``value`` and ``__table``, without tombstones."""
    return lambda records, batch_id: handler(
        tag_table(drop_tombstones(decode_value(repartition_small_scan(records)))),
        batch_id,
    )


def message_count_sink(path: str) -> Sink:
    """Create a sink that appends each batch's message count and size per table, without landing the messages."""

    def write_counts(messages: DataFrame, batch_id: int) -> None:
        metrics = F.count("*").alias("n_messages"), F.sum(F.length("value")).alias(
            "n_chars"
        )
        append_parquet(
            messages.groupBy(TABLE_KEY).agg(
                *metrics, F.lit(batch_id).cast("long").alias("batch_id")
            ),
            path,
        )

    return message_sink(write_counts)


def read_message_counts(spark: SparkSession, path: str) -> DataFrame:
    """Sum one topic's ``message_count_sink`` output by table, deduplicating replayed batches."""
    counts = read_parquet(spark, path, _MESSAGE_COUNT_SCHEMA).distinct()
    return counts.groupBy(TABLE_KEY).agg(
        F.sum("n_messages").alias("n_messages"), F.sum("n_chars").alias("n_chars")
    )
