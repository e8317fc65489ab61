"""An append-only Parquet table that exposes one current row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from changequay.functions.columns import column
from changequay.functions.grouping import keep_min_by_key
from changequay.sources.filesystem import mark_ready, list_ready_folders
from changequay.sources.parquet_folders import append_parquet, read_parquet

_BATCH_ID_COL = "__batch_id"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table: upserts append rows, and reads deduplicate them by key.

    Write cost scales with batch size rather than table size, and replaying a batch is
    idempotent. Every ``compact_every`` batches the current rows are compacted into a new
    ``generation-*`` folder to keep reads fast. Earlier generations are no longer read.

    Attributes:
        schema: The table schema. Columns added later are read as null in older rows.
        rank: Ordering expression; the lowest value per key is kept. Defaults to latest batch first.
        partition_by: Key columns to partition the files by.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    rank: Column | None = None
    partition_by: Sequence[str] = ()
    compact_every: int = 16

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of rows. Batch ids must be non-decreasing."""
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(before_batch=batch_id)
        self._append(
            df.withColumn(_BATCH_ID_COL, F.lit(batch_id).cast("long")),
            self._current_generation(),
        )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot before the latest batch if ``before_batch`` is that batch's id."""
        return self._resolve(before_batch).select(*map(column, self.schema.names))

    def history(self) -> DataFrame:
        """Scan current and some superseded rows without deduplicating, so callers can filter before a shuffle."""
        return self._stored().drop(_BATCH_ID_COL)

    def compact(self, before_batch: int) -> None:
        """Compact the table to one row per key. All batches written so far must precede ``before_batch``."""
        generation = _generation_name(before_batch)
        if generation > self._current_generation():
            self._append(self._resolve(before_batch), generation)
            mark_ready(self.spark, f"{self.path}/{generation}")

    def _stored(self) -> DataFrame:
        stored_schema = StructType(
            [*self.schema, StructField(_BATCH_ID_COL, LongType())]
        )
        return read_parquet(
            self.spark, f"{self.path}/{self._current_generation()}", stored_schema
        )

    def _resolve(self, before_batch: int | None) -> DataFrame:
        df = self._stored()
        if before_batch is not None:
            df = df.filter(F.col(_BATCH_ID_COL) < before_batch)
        return keep_min_by_key(df, self.keys, self._rank())

    def _rank(self) -> Column:
        return -F.col(_BATCH_ID_COL) if self.rank is None else self.rank

    def _append(self, df: DataFrame, generation: str) -> None:
        append_parquet(df, f"{self.path}/{generation}", self.partition_by)

    def _current_generation(self) -> str:
        return max(
            list_ready_folders(self.spark, self.path), default=_generation_name(0)
        )


def _generation_name(first_batch_id: int) -> str:
    return f"generation-{first_batch_id:012d}"
