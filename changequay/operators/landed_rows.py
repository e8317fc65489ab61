"""Parse the physical lines of landed files into typed rows and derive the current table state.

The input comes from ``scan_lines`` or ``with_file_metadata``. Each line is validated independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changequay.functions.columns import ColumnTypes, column, evaluate_once
from changequay.functions.csv_fields import field_at, split_line, cast_field
from changequay.functions.text import normalize_csv_text
from changequay.model import CORRUPT_RECORD, DATE, OP, SOURCE_MS, TABLE
from changequay.operators.messages import is_delete

FOLDER_COLUMNS = ("job_id", TABLE, DATE)


def is_data_line() -> Column:
    """Return whether a line is neither the header nor empty."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` column."""
    return lines.withColumn("fields", evaluate_once(split_line(F.col("line_text"))))


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Filter to data lines and split each into ``fields``."""
    return with_fields(lines.filter(is_data_line()))


def matches_header() -> Column:
    """Return whether a split line has as many fields as its file's header."""
    return F.size("fields") == F.size("names")


def field_called(name: Column | str) -> Column:
    """Return a split line's raw value for the header column ``name``, or null if it is missing or empty."""
    return field_at(F.col("fields"), F.array_position("names", name).cast("int") - 1)


def named_field(name: str, type_name: str = "string") -> Column:
    """Return ``field_called(name)`` cast to ``type_name`` and aliased as ``name``, or null if the cast fails."""
    return cast_field(field_called(name), type_name).alias(name)


def parse_rows_by_header(
    lines: DataFrame, columns: ColumnTypes, keep: Sequence[str] = FOLDER_COLUMNS
) -> DataFrame:
    """Parse lines that match their header, resolving ``columns`` by name regardless of each file's column order."""
    valid_lines = split_data_lines(lines).filter(matches_header())
    return valid_lines.select(
        *keep, *(named_field(name, type_name) for name, type_name in columns.items())
    )


def parse_rows_by_position(lines: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Parse one table's data lines into typed ``columns`` by position, ignoring the header.

    A line is corrupt if it has the wrong number of fields or a field that fails to cast. Its columns
    are then null and ``_corrupt_record`` holds the raw line. Unlike in Spark's CSV reader, this check
    does not depend on which columns are selected later, so no caching is needed.
    """
    raw_fields = {
        name: field_at(F.col("fields"), index) for index, name in enumerate(columns)
    }
    typed_row = F.struct(
        *(
            cast_field(raw, columns[name]).alias(name)
            for name, raw in raw_fields.items()
        )
    )
    type_checks = (
        raw.isNull() | F.col("row")[name].isNotNull()
        for name, raw in raw_fields.items()
        if columns[name] != "string"
    )
    is_valid = F.col("is_sound")
    return (
        split_data_lines(lines)
        .withColumn("row", evaluate_once(typed_row))
        .withColumn(
            "is_sound",
            evaluate_once(reduce(and_, type_checks, F.size("fields") == len(columns))),
        )
        .select(
            *(F.when(is_valid, F.col("row")[name]).alias(name) for name in columns),
            *FOLDER_COLUMNS,
            F.when(~is_valid, F.col("line_text")).alias(CORRUPT_RECORD),
        )
    )


def split_corrupt(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_rows_by_position`` into valid rows and corrupt records."""
    is_valid = F.col(CORRUPT_RECORD).isNull()
    return rows.filter(is_valid).drop(CORRUPT_RECORD), rows.filter(~is_valid).select(
        *FOLDER_COLUMNS, CORRUPT_RECORD
    )


def get_current_rows(lines: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Return the latest landed row for each ``id`` of one table, unless it is a delete.

    Landed files have no log sequence numbers, so ties on source time are broken by file path and line number.
    """
    required_columns = {"id": "long", SOURCE_MS: "long", OP: "string", **columns}
    latest = F.max_by(
        F.struct(SOURCE_MS, OP, *map(column, columns)),
        F.struct(SOURCE_MS, "file_path", "line_no"),
    )
    return (
        parse_rows_by_header(lines, required_columns, keep=("file_path", "line_no"))
        .dropna(subset=["id", SOURCE_MS])
        .groupBy("id")
        .agg(latest.alias("latest"))
        .select("id", "latest.*")
        .filter(~is_delete())
        .drop(OP)
    )


def reconcile(
    landed: DataFrame, source: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report mismatched ids as ``only_source``, ``only_landed`` or ``differs``, listing any differing columns.

    Strings are normalized to their plain CSV form, so trimming during landing does not count as a difference.
    """

    def normalize_rows(rows: DataFrame, side: str) -> DataFrame:
        is_string = {
            name: isinstance(rows.schema[name].dataType, StringType) for name in columns
        }
        values = (
            (
                normalize_csv_text(column(name)) if is_string[name] else column(name)
            ).alias(name)
            for name in columns
        )
        return rows.select("id", F.struct(*values).alias(side))

    landed_row = F.col("landed")
    source_row = F.col("source")
    differences = F.concat_ws(
        ",",
        *(
            F.when(~landed_row[name].eqNullSafe(source_row[name]), name)
            for name in columns
        ),
    )
    finding = (
        F.when(landed_row.isNull(), "only_source")
        .when(source_row.isNull(), "only_landed")
        .when(differences != "", "differs")
    )
    return (
        normalize_rows(landed, "landed")
        .join(normalize_rows(source, "source"), "id", "full")
        .select(
            "id",
            finding.alias("finding"),
            F.when(finding == "differs", differences).alias("different_columns"),
        )
        .filter(F.col("finding").isNotNull())
    )
