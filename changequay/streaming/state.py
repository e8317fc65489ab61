"""Jobs that persist the output of stateful streaming queries.

No watermark is set, because changes can arrive weeks late and must still be processed. State therefore
grows with the number of keys, which is why jobs keep it in RocksDB rather than on the heap.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from changequay.execution import force_evaluation
from changequay.sources.keyed_table import KeyedTable
from changequay.sources.parquet_folders import append_parquet, read_parquet
from changequay.streaming.job import StreamJob
from changequay.streaming.sinks import exactly_once_sink


def aggregate_job(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Maintain a streaming aggregation in ``<folder>/table``, upserting only the groups that each batch changes."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/table", aggregated_df.schema, keys
    )
    return StreamJob(
        aggregated_df,
        f"{folder}/checkpoint",
        table.upsert,
        table.read,
        output_mode="update",
    )


def append_job(df: DataFrame, folder: str) -> StreamJob:
    """Append each row of a stream exactly once to the Parquet folder ``<folder>/output``."""
    output_path = f"{folder}/output"
    checkpoint_path = f"{folder}/checkpoint"
    append_once = exactly_once_sink(append_parquet, output_path, checkpoint_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if not append_once(batch, batch_id):
            # The rows are already written, but Spark only commits a batch's state when the batch is evaluated.
            force_evaluation(batch)

    return StreamJob(
        df,
        checkpoint_path,
        sink,
        partial(read_parquet, df.sparkSession, output_path, df.schema),
    )
