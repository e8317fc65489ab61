"""Column references, type names and input schema validation for operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to type names from ``SCALAR_TYPES``."""

SCALAR_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return F.col(quoted(name))


def struct_of(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct."""
    return F.struct(*map(quoted, names))


def select_case_sensitive(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by exact name, even if other column names differ only in case."""
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return positional_df.select(
        [F.col(f"_{df.columns.index(name)}").alias(name) for name in names]
    )


def build_struct_type(columns: ColumnTypes) -> StructType:
    """Build a Spark schema from a mapping of column names to type names."""
    return StructType(
        [
            StructField(name, SCALAR_TYPES[type_name])
            for name, type_name in columns.items()
        ]
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-element generator, for use with ``withColumn``.

    Catalyst inlines a plain column's expression into every downstream filter, which would parse each
    message once per predicate. It does not push those filters down through a generator.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` once regardless of how often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def literal(value: object, sql_type: str) -> Column:
    """Build a single constant expression from nested lists and dicts of any size."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def concat_sorted_distinct(names: Column) -> Column:
    """Deduplicate an array of names, sort it by code point and join it with commas."""
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")


def require_column(df: DataFrame, name: str, *sql_types: str) -> None:
    """Raise ``ValueError`` unless ``df`` has a column with this exact name and one of the given SQL types."""
    dtype = dict(df.dtypes).get(name)
    if dtype not in sql_types:
        raise ValueError(
            f"expected a column named {name!r} of type {' or '.join(sql_types)}, found {dtype or 'no such column'}"
        )


def require_only_column(df: DataFrame, name: str, sql_type: str) -> None:
    """Raise ``ValueError`` unless ``df`` has exactly one column, with the given name and type."""
    if df.dtypes != [(name, sql_type)]:
        raise ValueError(
            f"expected only a column named {name!r} of type {sql_type}, found {df.dtypes}"
        )
