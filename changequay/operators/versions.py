"""Parsing, deduplication and ordering of source row versions.

A *version* is a change with an integer ``id`` and ``__lsn``. Changes with the same table, id, source
time and ``__lsn`` are duplicates, and the one with the lowest log position is kept. A row's versions
are ordered by source time and then ``__lsn``, never by arrival time.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import ColumnTypes, column, struct_of
from changequay.functions.grouping import keep_min_by_key
from changequay.model import LSN, OP, POSITION_COLUMNS, SOURCE_MS, TABLE
from changequay.operators.messages import arrival_ms, parse_row_changes

ROW_KEY = (TABLE, "id")
VERSION_ORDER = (SOURCE_MS, LSN)
VERSION_KEY = (*ROW_KEY, *VERSION_ORDER)
LOG_POSITION = "__position"
ARRIVAL_MS = "__arrival_ms"

Exports = Mapping[str, DataFrame]
"""Source table snapshots by name, exported before the log begins. They may contain exact duplicate rows."""


def parse_raw_versions(
    records: DataFrame,
    tables: Collection[str],
    payload_types: ColumnTypes | None = None,
    keep_message: bool = False,
) -> DataFrame:
    """Parse all versions, including duplicates, into key, ``__op``, log position, arrival time and typed payload."""
    payload_types = payload_types or {}
    messages = records.select(
        struct_of(POSITION_COLUMNS).alias(LOG_POSITION),
        arrival_ms().alias(ARRIVAL_MS),
        "value",
    )
    return (
        parse_row_changes(
            messages, tables, {LSN: "long", OP: "string", **payload_types}
        )
        .filter(F.col(LSN).isNotNull())
        .select(
            *VERSION_KEY,
            OP,
            LOG_POSITION,
            ARRIVAL_MS,
            *map(column, payload_types),
            *(["value"] if keep_message else []),
        )
    )


def get_distinct_versions(
    records: DataFrame,
    tables: Collection[str],
    payload_types: ColumnTypes | None = None,
) -> DataFrame:
    """Deduplicate versions, keeping the earliest arrival time of each."""
    values = struct_of([OP, *(payload_types or {})])
    return (
        parse_raw_versions(records, tables, payload_types)
        .groupBy(*VERSION_KEY)
        .agg(
            F.min_by(values, LOG_POSITION).alias("__first_copy"),
            F.min(ARRIVAL_MS).alias(ARRIVAL_MS),
        )
        .select(*VERSION_KEY, ARRIVAL_MS, "__first_copy.*")
    )


def latest_first_sort_key() -> Column:
    """Build a sort key that orders versions latest first, breaks ties by log position and puts exported rows last."""
    return F.struct(
        F.col(LSN).isNull(), F.bitwise_not(SOURCE_MS), F.bitwise_not(LSN), LOG_POSITION
    )


def get_latest_versions(raw_versions: DataFrame) -> DataFrame:
    """Return the latest version of each row from the result of ``parse_raw_versions``, including deletes."""
    return keep_min_by_key(raw_versions, ROW_KEY, latest_first_sort_key())


def union_exports(versions: DataFrame, exports: Exports) -> DataFrame:
    """Append each table's exported rows as the oldest versions, with null source time and ``__op``.

    Export columns that exist in ``versions`` are cast to its types; the rest are dropped.
    """
    types = {field.name: field.dataType for field in versions.schema}
    for table, export in exports.items():
        shared = [
            column(name).cast(types[name]).alias(name)
            for name in export.columns
            if name in types
        ]
        versions = versions.unionByName(
            export.select(F.lit(table).alias(TABLE), *shared), allowMissingColumns=True
        )
    return versions


def is_exported() -> Column:
    """Return whether a row in the result of ``union_exports`` comes from an export."""
    return F.col(LSN).isNull()
