"""Build source table replicas by applying change events to an exported snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changequay.execution import empty_dataframe
from changequay.functions.columns import ColumnTypes, column
from changequay.functions.times import date_literal, utc_date
from changequay.model import DATE, RECORD_SCHEMA, SOURCE_MS, TABLE
from changequay.operators.messages import is_delete
from changequay.operators.versions import (
    ROW_KEY,
    Exports,
    get_latest_versions,
    latest_first_sort_key,
    parse_raw_versions,
    union_exports,
)
from changequay.sources.keyed_table import KeyedTable
from changequay.workspace import checkpoint


def get_latest_row_states(
    records: DataFrame,
    tables: Sequence[str],
    payload_types: ColumnTypes,
    exports: Exports,
    before_ms: int | None = None,
) -> DataFrame:
    """Return the latest version of each row, falling back to its exported values. Deleted rows are included.

    If ``before_ms`` is set, only versions with an earlier source timestamp are used, regardless of arrival time.
    """
    versions = parse_raw_versions(records, tables, payload_types)
    if before_ms is not None:
        versions = versions.filter(F.col(SOURCE_MS) < before_ms)
    return get_latest_versions(union_exports(versions, exports))


def get_active_rows(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one table's non-deleted rows. ``changed_ms`` is null for rows unchanged since the export."""
    return states.filter(~is_delete()).select(
        "id", *map(column, columns), F.col(SOURCE_MS).alias("changed_ms")
    )


class Replica:
    """A persisted replica of one source table, updated by upserting numbered batches of records.

    Delete markers are retained, and a late-arriving older version never overwrites or restores a row.
    Merging a batch is idempotent. ``payload_types`` may include columns that are missing from the
    export or from earlier batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: str, payload_types: ColumnTypes
    ) -> None:
        self._table, self._payload = table, payload_types
        self._no_versions = parse_raw_versions(
            empty_dataframe(spark, RECORD_SCHEMA), [table], payload_types
        )
        self._stored = KeyedTable(
            spark, path, self._no_versions.schema, ROW_KEY, latest_first_sort_key()
        )

    def load(self, export: DataFrame) -> None:
        """Load the initial snapshot as batch 0."""
        self._stored.upsert(
            union_exports(self._no_versions, {self._table: export}), batch_id=0
        )

    def merge(self, records: DataFrame, batch_id: int, compact: bool = True) -> None:
        """Upsert a batch of records and, by default, compact the table. Batch ids start at 1.

        When merging small batches into a large table, use ``compact=False`` to write only the changed rows.
        """
        self._stored.upsert(
            get_latest_versions(
                parse_raw_versions(records, [self._table], self._payload)
            ),
            batch_id,
        )
        if compact:
            self._stored.compact(before_batch=batch_id + 1)

    def read(self) -> DataFrame:
        """Read the replica's active rows."""
        return get_active_rows(self._stored.read(), list(self._payload))


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``table`` that references the ``id`` column of ``target``."""

    table: str
    column: str
    target: str


def find_foreign_key_violations(
    states: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Find references from active rows to ``deleted`` or ``unknown`` rows in ``get_latest_row_states`` output."""
    fk_columns = sorted({fk.column for fk in foreign_keys})
    # Checkpoint so both sides of the join are plain exchanges, which lets AQE split partitions with skewed ids.
    states = checkpoint(
        states.select(
            *ROW_KEY, is_delete().alias("is_deleted"), *map(column, fk_columns)
        )
    )
    fk_structs = (
        F.struct(
            F.lit(fk.column).alias("column_name"),
            F.lit(fk.target).alias("target_table"),
            F.when(F.col(TABLE) == fk.table, column(fk.column)).alias("target_id"),
        )
        for fk in foreign_keys
    )
    references = states.filter(~F.col("is_deleted")).select(
        *ROW_KEY, F.inline(F.array(*fk_structs))
    )
    targets = states.select(
        F.col(TABLE).alias("target_table"), F.col("id").alias("target_id"), "is_deleted"
    )
    reason = F.when(F.col("is_deleted"), "deleted").when(
        F.col("is_deleted").isNull(), "unknown"
    )
    return (
        references.filter(F.col("target_id").isNotNull())
        .join(targets, ["target_table", "target_id"], "left")
        .select(*ROW_KEY, "column_name", "target_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def count_active_rows_by_day(
    records: DataFrame, exports: Exports, start_date: date, end_date: date
) -> DataFrame:
    """Count each exported table's active rows at the end of each UTC day, with the day-over-day change.

    Counts are a running sum of row additions and removals, which avoids expanding every row for every day.
    """
    baseline_date = date_literal(start_date - timedelta(days=1))
    versions = union_exports(parse_raw_versions(records, list(exports)), exports)
    # Assign exported rows and all changes before start_date to the baseline date.
    end_of_day_states = (
        versions.withColumn(DATE, F.greatest(utc_date(F.col(SOURCE_MS)), baseline_date))
        .filter(F.col(DATE) <= date_literal(end_date))
        .groupBy(*ROW_KEY, DATE)
        .agg(
            F.min_by((~is_delete()).cast("int"), latest_first_sort_key()).alias(
                "is_live"
            )
        )
    )
    count_delta = F.col("is_live") - F.lag("is_live", default=0).over(
        Window.partitionBy(*ROW_KEY).orderBy(DATE)
    )
    date_spine = (
        records.sparkSession.range(1)
        .select(F.explode(F.lit(list(exports))).alias(TABLE))
        .select(
            TABLE,
            F.explode(F.sequence(baseline_date, date_literal(end_date))).alias(DATE),
            F.lit(0).alias("step"),
        )
    )
    n_active = F.sum("net_change").over(Window.partitionBy(TABLE).orderBy(DATE))
    return (
        end_of_day_states.select(TABLE, DATE, count_delta.alias("step"))
        .unionByName(date_spine)
        .groupBy(TABLE, DATE)
        .agg(F.sum("step").alias("net_change"))
        .select(TABLE, DATE, n_active.alias("n_live"), "net_change")
        .filter(F.col(DATE) > baseline_date)
    )
