"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import column, struct_of


def sanitize_text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit("")).alias(
        "text"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(numbers: Column) -> Column:
    """Return the sum of an array column as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    return rows.select(
        struct_of(rows.columns).alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_row(packed_df: DataFrame, **new_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``new_cols``, replacing any columns with the same name."""
    original_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    columns = {name: F.col("row")[name] for name in original_names} | new_cols
    return packed_df.select([value.alias(name) for name, value in columns.items()])
