"""Loading landed lines into typed Parquet tables that can be queried by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.execution import run_concurrently, union_all
from changequay.functions.columns import column, literal, quoted
from changequay.functions.csv_fields import cast_field
from changequay.functions.grouping import sum_columns
from changequay.model import CORRUPT_RECORD, DATE, TABLE
from changequay.operators.landed_rows import (
    FOLDER_COLUMNS,
    field_called,
    matches_header,
    parse_rows_by_position,
    split_data_lines,
)
from changequay.sources.csv_folders import rebalance_for_write
from changequay.sources.landed import scan_lines
from changequay.sources.layout import LandedFiles, table_folder
from changequay.sources.parquet_folders import append_parquet, read_parquet
from changequay.sources.registry import DeclaredSchema
from changequay.workspace import new_folder


def load_tables(
    lines: DataFrame,
    schemas: Mapping[str, DeclaredSchema],
    path: str,
    view_prefix: str = "landed_",
) -> dict[str, str]:
    """Append each declared table's lines to its Parquet table under ``path``, partitioned by date.

    Lines that do not match their header are quarantined in ``<path>/misshapen``. Every table, even an
    empty one, is registered as a temporary view. Returns the view names by table.
    """
    spark = lines.sparkSession
    parsed = split_data_lines(lines.filter(F.col(TABLE).isin(*schemas)))
    # Split the lines into their declared fields once and stage them, so each table reads only its own partition.
    table_cols = literal(
        {table: list(schema.columns) for table, schema in schemas.items()},
        "map<string, array<string>>",
    )
    fields = F.when(
        matches_header(), F.transform(table_cols[F.col(TABLE)], field_called)
    )
    malformed = F.when(~matches_header(), F.struct("file_path", "line_no", "line_text"))
    parsed = parsed.select(
        DATE,
        fields.alias("texts"),
        malformed.alias("misfit"),
        TABLE,
        matches_header().alias("fits"),
    )
    append_parquet(
        parsed, staging_dir := new_folder(spark, "split-lines"), [TABLE, "fits"]
    )
    parsed = read_parquet(spark, staging_dir, parsed.schema)

    def load_table(table: str) -> str:
        folder = table_folder(table)
        columns = schemas[table].columns
        typed_cols = (
            cast_field(F.col("texts")[i], columns[name]).alias(name)
            for i, name in enumerate(columns)
        )
        rows = parsed.filter((F.col(TABLE) == table) & F.col("fits")).select(
            DATE, *typed_cols
        )
        append_parquet(rebalance_for_write(rows, [DATE]), f"{path}/{folder}", [DATE])
        view = quoted(view_prefix + table)
        read_parquet(spark, f"{path}/{folder}", rows.schema).createOrReplaceTempView(
            view
        )
        return view

    views = run_concurrently(spark, load_table, schemas)
    append_parquet(
        parsed.filter("not fits").select("misfit.*", TABLE, DATE), f"{path}/misshapen"
    )
    return dict(zip(schemas, views))


def split_valid_and_corrupt_lines(
    spark: SparkSession,
    files: LandedFiles,
    schemas: Mapping[str, DeclaredSchema],
    path: str,
) -> DataFrame:
    """Write each declared table's valid typed rows and corrupt lines separately, and return the corrupt lines.

    A table's files are read once, parsed by position, and written to the Parquet partitions ``is_corrupt=false``
    and ``is_corrupt=true`` under ``<path>/tableName=<table>``.
    """

    def parse_and_write_table(table: str) -> None:
        rows = parse_rows_by_position(
            scan_lines(spark, replace(files, table=table)), schemas[table].columns
        )
        flagged_rows = rows.drop(TABLE).withColumn(
            "is_corrupt", F.col(CORRUPT_RECORD).isNotNull()
        )
        append_parquet(flagged_rows, f"{path}/{table_folder(table)}", ["is_corrupt"])

    run_concurrently(spark, parse_and_write_table, schemas)
    read_schema = f"job_id string, {DATE} date, {CORRUPT_RECORD} string, {TABLE} string, is_corrupt boolean"
    return (
        read_parquet(spark, path, read_schema)
        .filter("is_corrupt")
        .select(*FOLDER_COLUMNS, CORRUPT_RECORD)
    )


def compute_column_counts(
    tables: Mapping[str, DataFrame], declared_columns: DataFrame
) -> DataFrame:
    """Compute total (``n_rows``), non-null (``n_filled``) and distinct (``n_distinct``) counts per declared column."""
    unpivoted_tables = (
        _unpivot_as_strings(rows).withColumn(TABLE, F.lit(table))
        for table, rows in tables.items()
    )
    # Placeholder rows keep the columns of empty tables in the result.
    placeholder_rows = declared_columns.select(
        F.col("table_name").alias(TABLE),
        "column_name",
        F.lit(None).alias("value"),
        F.lit(0).alias("n_rows"),
    )
    n_non_null = F.sum(F.when(F.col("value").isNotNull(), F.col("n_rows")).otherwise(0))
    return (
        union_all([placeholder_rows, *unpivoted_tables])
        .groupBy(TABLE, "column_name", "value")
        .agg(*sum_columns("n_rows"))
        .groupBy(TABLE, "column_name")
        .agg(
            *sum_columns("n_rows"),
            n_non_null.alias("n_filled"),
            F.count("value").alias("n_distinct"),
        )
    )


def _unpivot_as_strings(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per cell. Two ``value`` strings are equal if and only if the original values are."""
    # Adding zero normalizes -0.0 to 0.0.
    values = (
        column(name) + 0.0 if dtype == "double" else column(name)
        for name, dtype in rows.dtypes
    )
    pairs = F.arrays_zip(
        F.lit(rows.columns), F.array(*(value.cast("string") for value in values))
    )
    return rows.select(
        F.inline(pairs).alias("column_name", "value"), F.lit(1).alias("n_rows")
    )
