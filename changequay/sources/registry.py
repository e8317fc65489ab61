"""Read the config tables that list the tables to ingest and the schemas declared by their consumers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from changequay.execution import collect_bounded
from changequay.functions.columns import ColumnTypes

NON_STRING_TYPES = ("long", "double", "boolean")
"""Supported non-string types. Any other declared type falls back to string."""


@dataclass(frozen=True)
class DeclaredSchema:
    """The schema a table's consumers expect. Columns are sorted by name to match their order in the files."""

    columns: ColumnTypes
    required: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        sorted_columns = {
            name: dtype if dtype in NON_STRING_TYPES else "string"
            for name, dtype in sorted(self.columns.items())
        }
        object.__setattr__(self, "columns", sorted_columns)


def get_registered_tables(registry: DataFrame) -> list[str]:
    """Return the sorted, distinct ``table_name`` values in the registry."""
    return sorted(
        {
            row.table_name
            for row in collect_bounded(
                registry.select("table_name"), "registered tables"
            )
        }
    )


def get_declared_schemas(declared_columns: DataFrame) -> dict[str, DeclaredSchema]:
    """Build each table's schema from rows of ``table_name``, ``column_name``, ``data_type`` and ``is_required``."""
    rows_by_table: dict[str, list] = {}
    for row in collect_bounded(declared_columns, "declared columns"):
        rows_by_table.setdefault(row.table_name, []).append(row)
    return {
        table: DeclaredSchema(
            {row.column_name: row.data_type for row in rows},
            frozenset(row.column_name for row in rows if row.is_required),
        )
        for table, rows in sorted(rows_by_table.items())
    }
