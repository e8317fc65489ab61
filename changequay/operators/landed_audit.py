"""Audits of landed files, computed from rows of ``file_path``, ``line_no`` and ``line_text``.

Lines are aggregated to one row per file before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import literal, concat_sorted_distinct
from changequay.functions.csv_fields import parse_header
from changequay.functions.grouping import sum_columns
from changequay.model import DATE, TABLE
from changequay.operators.landed_rows import FOLDER_COLUMNS, is_data_line
from changequay.sources.layout import parse_partition_values
from changequay.sources.registry import DeclaredSchema
from changequay.workspace import checkpoint, prepare_join_lookup


def summarize_files(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each file's partition values, data line count (``n_lines``), size (``n_bytes``) and ``extra_aggs``."""
    return (
        lines.groupBy("file_path")
        .agg(
            F.count_if(is_data_line()).alias("n_lines"),
            F.sum(F.octet_length("line_text") + 1).alias("n_bytes"),
            *extra_aggs,
        )
        .withColumns(parse_partition_values(F.col("file_path")))
    )


def summarize_folders(lines: DataFrame) -> DataFrame:
    """Count files, lines and bytes per job id, table and date. A job's leftover files have a null table and date."""
    return (
        summarize_files(lines)
        .groupBy(*FOLDER_COLUMNS)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("n_lines") == 0).alias("n_empty_files"),
            *sum_columns("n_lines", "n_bytes"),
            F.max("n_bytes").alias("max_file_bytes"),
        )
    )


def detect_header_drift(
    lines: DataFrame, schemas: Mapping[str, DeclaredSchema]
) -> DataFrame:
    """Compare each distinct header of each declared table with its schema, reporting missing and extra columns."""
    columns_by_table = {
        table: list(schema.columns) for table, schema in schemas.items()
    }
    expected = literal(columns_by_table, "map<string, array<string>>")[F.col(TABLE)]
    actual = parse_header(F.col("header"))
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_path", F.col("line_text").alias("header")
    )
    return (
        summarize_files(lines)
        .filter(expected.isNotNull())
        .join(headers, "file_path")
        .groupBy(TABLE, "header")
        .agg(F.count("*").alias("n_files"), *sum_columns("n_lines"))
        .withColumns(
            {
                "missing_columns": concat_sorted_distinct(
                    F.array_except(expected, actual)
                ),
                "extra_columns": concat_sorted_distinct(
                    F.array_except(actual, expected)
                ),
                "is_match": actual == expected,
            }
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find exact duplicates of an earlier file for the same table and date, each with the original's path.

    A file's fingerprint is the XOR of 128 bits derived from the SHA-256 of each numbered line. It is sensitive
    to line order but can be aggregated in any order, so no file has to be collected into a single partition.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "line_text"), 256)
    fingerprint_parts = (
        F.bit_xor(F.xxhash64(F.substring("digest", start, 32))) for start in (1, 33)
    )
    files = summarize_files(
        lines.withColumn("digest", digest),
        F.array(*fingerprint_parts).alias("fingerprint"),
    )
    files = files.filter(F.col(TABLE).isNotNull() & (F.col("n_lines") > 0))
    content_key = F.struct(TABLE, DATE, "n_lines", "n_bytes", "fingerprint")
    files = checkpoint(files.select("file_path", content_key.alias("content")))
    by_content = files.groupBy("content").agg(
        F.min("file_path").alias("original_path"), F.count("*").alias("n_files")
    )
    return (
        files.join(
            prepare_join_lookup(by_content.filter(F.col("n_files") > 1)), "content"
        )
        .filter(F.col("file_path") != F.col("original_path"))
        .select(
            "file_path",
            "original_path",
            f"content.{TABLE}",
            f"content.{DATE}",
            "content.n_lines",
        )
    )
