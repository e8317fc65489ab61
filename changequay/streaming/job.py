"""Run-once streaming jobs that pass all unprocessed rows to a sink in micro-batches and then stop."""

from __future__ import annotations

import traceback
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changequay.execution import session_settings
from changequay.functions.columns import require_column

Sink = Callable[[DataFrame, int], object]
"""Callback that takes a batch and its id. If it raises, the batch is not committed and the next run retries it."""

_POLL_SECONDS = 0.1
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_job(records: DataFrame, checkpoint: str, sink: Sink) -> StreamingQuery:
    """Start processing ``records`` from the checkpoint and return the running query.

    ``records`` is any stream with a ``value`` column. The query terminates once the backlog is
    processed. Progress is checkpointed after each batch, and a later run may use a different sink.
    """
    require_column(records, "value", "binary", "string")
    return _start(records, checkpoint, sink)


def run_job(
    records: DataFrame, checkpoint: str, sink: Sink, max_batches: int | None = None
) -> int:
    """Run ``start_job`` to completion and return the number of batches processed. Sink errors are propagated.

    If ``max_batches`` is set, the run stops after that many batches and the next run resumes from there.
    """
    return _run_query(partial(start_job, records, checkpoint), sink, max_batches)


@dataclass(frozen=True)
class StreamJob:
    """A derived stream and the sink that stores it. ``read`` returns the output written so far."""

    rows: DataFrame
    checkpoint: str
    sink: Sink
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def run(
        self, max_batches: int | None = None, n_partitions: int | None = None
    ) -> int:
        """Process the backlog from the checkpoint, as ``run_job`` does.

        The state store is RocksDB unless the session overrides it. The first run permanently sets the number
        of state partitions to ``n_partitions``, which defaults to the session's shuffle partition count.
        """
        spark = self.rows.sparkSession
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if n_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(n_partitions)
        start = partial(
            _start, self.rows, self.checkpoint, output_mode=self.output_mode
        )
        with session_settings(spark, settings):
            return _run_query(start, self.sink, max_batches)


def _start(
    rows: DataFrame, checkpoint: str, sink: Sink, output_mode: str = "append"
) -> StreamingQuery:
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(availableNow=True).start()


def _run_query(
    start: Callable[[Sink], StreamingQuery], sink: Sink, max_batches: int | None
) -> int:
    n_batches = 0
    stop_requested = False

    def counting_sink(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal n_batches, stop_requested
        if n_batches == max_batches:
            # Stop before calling the sink; stopping at any other point could interrupt a write.
            stop_requested = True
            _wait_for_stop(batch_df.sparkSession)
        sink(batch_df, batch_id)
        n_batches += 1

    query = start(counting_sink)
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if stop_requested:
                query.stop()
    except StreamingQueryException:
        if not stop_requested:
            raise
    return n_batches


def _wait_for_stop(batch_session: SparkSession) -> None:
    """Block until the query is stopped, then raise so the batch is not committed.

    The batch's session has no queries of its own, so only an interrupt ends the wait.
    """
    cause = ""
    try:
        batch_session.streams.awaitAnyTermination()
    except Py4JJavaError as error:
        # Spark detects its own interrupt from these two lines; a longer message causes a stack overflow.
        cause = "\n".join(traceback.format_exception_only(error)[0].splitlines()[:2])
    raise InterruptedError(cause)
