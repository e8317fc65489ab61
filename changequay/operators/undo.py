"""Reverting a period of bad changes while preserving later updates."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import ColumnTypes, struct_of
from changequay.model import LSN, OP, SOURCE_MS
from changequay.operators.encoding import build_change_event, build_record_key
from changequay.operators.messages import is_delete
from changequay.operators.versions import (
    is_exported,
    latest_first_sort_key,
    parse_raw_versions,
    union_exports,
)


def revert_period(
    records: DataFrame,
    table: str,
    payload_types: ColumnTypes,
    export: DataFrame,
    start_ms: int,
    end_ms: int,
) -> DataFrame:
    """Return the reverted payload of each ``id`` changed in the source time range ``[start_ms, end_ms)``.

    Performs a three-way merge of the row before the period, after it, and now. Values unchanged since the period
    are reverted; those changed both during and after it are kept and flagged with ``has_conflict``. The merge is
    per column if the row exists in all three states, and per row otherwise. ``__op`` turns the current row into the
    result, and is null if they are equal. Source time and ``__lsn`` order it just after the row's latest version.
    """
    source_ms = F.col(SOURCE_MS)

    def get_latest_state(condition: Column) -> Column:
        return F.min_by(
            F.when(~is_delete(), struct_of(payload_types)),
            F.when(is_exported() | condition, latest_first_sort_key()),
        )

    states = (
        union_exports(
            parse_raw_versions(records, [table], payload_types), {table: export}
        )
        .groupBy("id")
        .agg(
            get_latest_state(source_ms < start_ms).alias("before"),
            get_latest_state(source_ms < end_ms).alias("after"),
            get_latest_state(F.lit(True)).alias("now"),
            F.bool_or(source_ms.between(start_ms, end_ms - 1)).alias("is_touched"),
            F.max(F.struct(SOURCE_MS, LSN)).alias("last"),
        )
        .filter("is_touched")
    )
    rows = before, after, current = F.col("before"), F.col("after"), F.col("now")
    values_by_column = {name: [row[name] for row in rows] for name in payload_types}
    always_exists = before.isNotNull() & after.isNotNull() & current.isNotNull()
    merged_cols = F.struct(
        *(
            _three_way_merge(*values).alias(name)
            for name, values in values_by_column.items()
        )
    )
    has_column_conflict = reduce(
        or_, (_has_merge_conflict(*values) for values in values_by_column.values())
    )

    result = F.col("result")
    op = (
        F.when(result.eqNullSafe(current), None)
        .when(current.isNull(), "c")
        .when(result.isNull(), "d")
        .otherwise("u")
    )
    return states.withColumn(
        "result", F.when(always_exists, merged_cols).otherwise(_three_way_merge(*rows))
    ).select(
        "id",
        op.alias(OP),
        F.when(always_exists, has_column_conflict)
        .otherwise(_has_merge_conflict(*rows))
        .alias("has_conflict"),
        "result.*",
        (F.col("last")[SOURCE_MS] + 1).alias(SOURCE_MS),
        F.col("last")[LSN].alias(LSN),
    )


def build_compensating_records(
    reverted_rows: DataFrame, topic: str, table: str
) -> DataFrame:
    """Build records to publish for the rows from ``revert_period`` that differ from the current state."""
    payload_cols = reverted_rows.drop(OP, "has_conflict", SOURCE_MS, LSN).columns
    event = build_change_event(
        payload_cols,
        table,
        F.col(SOURCE_MS),
        F.col(OP),
        source_name="undo",
        lsn=F.col(LSN),
    )
    key = build_record_key(table, F.col("id")).alias("kafka_key")
    return reverted_rows.filter(F.col(OP).isNotNull()).select(
        F.lit(topic).alias("topic"), key, event.alias("value")
    )


def _three_way_merge(before: Column, after: Column, current: Column) -> Column:
    return F.when(current.eqNullSafe(after), before).otherwise(current)


def _has_merge_conflict(before: Column, after: Column, current: Column) -> Column:
    return ~(
        before.eqNullSafe(after)
        | after.eqNullSafe(current)
        | before.eqNullSafe(current)
    )
