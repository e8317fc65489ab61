"""Read and write CSV folders with a header in every file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from changequay.functions.columns import column

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader parses any field equal to nullValue as null, even if quoted. With a sentinel that never
# appears in the data, only unquoted empty fields are null, and "" remains an empty string.
_PRESERVE_EMPTY_OPTIONS = {
    "nullValue": "null-7c1e4b09a6f34d52b8e0c3f19d27a645",
    "emptyValue": "",
}


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns to write fewer, evenly sized files. Skewed partitions are split across tasks."""
    return rows.hint("rebalance", *map(column, partition_by)) if partition_by else rows


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), lossless: bool = False
) -> None:
    """Append ``rows`` without rebalancing; see ``append_csv``."""
    options = {
        "header": "true",
        "lineSep": "\n",
        **NO_SUCCESS_MARKER,
        **(_PRESERVE_WHITESPACE_OPTIONS if lossless else {}),
    }
    rows.write.mode("append").options(**options).partitionBy(*partition_by).csv(path)


def append_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), lossless: bool = False
) -> None:
    """Append a DataFrame to a CSV folder. Partition columns are stored only in folder names.

    Plain CSV trims leading and trailing spaces and control characters, and reads empty strings
    as null. Set ``lossless`` on both write and read to round-trip every string unchanged.
    """
    write_csv(rebalance_for_write(rows, partition_by), path, partition_by, lossless)


def csv_reader(
    spark: SparkSession, schema: StructType, lossless: bool = False
) -> DataFrameReader:
    """Return a reader for files written by ``append_csv``, with support for multiline quoted fields."""
    return spark.read.schema(schema).options(
        multiLine="true", lineSep="\n", **(_PRESERVE_EMPTY_OPTIONS if lossless else {})
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, lossless: bool = False
) -> DataFrame:
    """Read a CSV folder, failing if any file's header does not match ``schema``."""
    rows = csv_reader(spark, schema, lossless).csv(
        path, header=True, enforceSchema=False
    )
    return rows.select(*map(column, schema.names))
