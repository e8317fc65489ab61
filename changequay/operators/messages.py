"""Parse Kafka records into messages and change events. All functions support streaming and batch DataFrames."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import (
    ColumnTypes,
    quoted,
    require_column,
    build_struct_type,
)
from changequay.functions.json_values import with_json_object
from changequay.functions.text import decode_utf8
from changequay.functions.times import utc_date
from changequay.model import DATE, MAX_EPOCH_MS, OP, SOURCE_MS, TABLE, TABLE_KEY

TOMBSTONE = "tombstone"
LANDABLE = "landable"
REJECTION_REASONS = ("malformed", "untagged", "unregistered", "bad_timestamp")

_IS_OBJECT_COL = "__object"
_MAX_PREFILTERED_TABLES = 2


def message_text() -> Column:
    """Cast the record value to a string for the JSON parser, which replaces invalid UTF-8 itself."""
    return F.expr("string(value)")


def arrival_ms() -> Column:
    """Return the record's broker arrival time in epoch milliseconds."""
    return F.unix_millis("kafka_ts")


def value_bytes() -> Column:
    """Return the size of the record value in bytes, or null for a tombstone."""
    return F.octet_length("value").cast("long")


def total_value_bytes() -> Column:
    """Sum a group's value sizes in bytes, counting tombstones as 0."""
    return F.coalesce(F.sum(value_bytes()), F.lit(0))


def is_delete(op: Column | None = None) -> Column:
    """Check whether a change is a delete. Any other operation, including null, is an upsert."""
    return (F.col(OP) if op is None else op).eqNullSafe("d")


def is_epoch_ms(value: Column) -> Column:
    """Check whether an integer is within the valid range for epoch milliseconds."""
    return value.between(-MAX_EPOCH_MS, MAX_EPOCH_MS)


def decode_value(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and ``value``, decoding the value as UTF-8."""
    require_column(records, "value", "binary", "string")
    return records.select(*extra_columns, decode_utf8(F.col("value")).alias("value"))


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Drop rows with a null value. Empty messages and delete events are retained."""
    require_column(messages, "value", "string")
    return messages.filter(F.col("value").isNotNull())


def tag_table(messages: DataFrame) -> DataFrame:
    """Add ``__table``, which is null if the key is missing or any part of the message is malformed."""
    require_column(messages, "value", "string")
    return with_json_fields(messages, {TABLE_KEY: "string"})


def filter_table(tagged: DataFrame, table: str) -> DataFrame:
    """Keep messages tagged with ``table``. The match is case- and whitespace-sensitive."""
    require_column(tagged, TABLE_KEY, "string")
    return tagged.filter(F.col(TABLE_KEY) == table)


def with_json_fields(
    records: DataFrame, keys: ColumnTypes, is_object: str | None = None
) -> DataFrame:
    """Add top-level JSON keys as typed columns, parsing each message once.

    The columns are null for tombstones and for messages that are not a single well-formed JSON object.
    ``is_object`` names an optional boolean column that flags well-formed objects.
    """
    require_column(records, "value", "binary", "string")
    new_columns = {key: F.expr(f"{_IS_OBJECT_COL}.{quoted(key)}") for key in keys}
    if is_object is not None:
        new_columns[is_object] = F.isnotnull(_IS_OBJECT_COL)
    return (
        with_json_object(
            records, message_text(), build_struct_type(keys), _IS_OBJECT_COL
        )
        .withColumns(new_columns)
        .drop(_IS_OBJECT_COL)
    )


def classify(records: DataFrame, tables: Collection[str]) -> DataFrame:
    """Add ``__table``, ``__source_ts_ms`` and each record's ``outcome``, given the registered ``tables``.

    The outcome is the first match among ``TOMBSTONE``, the ``REJECTION_REASONS`` and ``LANDABLE``.
    """
    outcome = (
        F.when(F.col("value").isNull(), TOMBSTONE)
        .when(~F.col("__is_object"), "malformed")
        .when(F.col(TABLE_KEY).isNull(), "untagged")
        .when(~F.col(TABLE_KEY).isin(*tables), "unregistered")
        .when(is_epoch_ms(F.col(SOURCE_MS)), LANDABLE)
        .otherwise("bad_timestamp")
    )
    parsed = with_json_fields(
        records, {TABLE_KEY: "string", SOURCE_MS: "long"}, is_object="__is_object"
    )
    return parsed.withColumn("outcome", outcome).drop("__is_object")


def parse_changes(
    records: DataFrame,
    tables: Collection[str] | None = None,
    keys: ColumnTypes | None = None,
) -> DataFrame:
    """Return the valid change events for ``tables``, or for all tables if ``tables`` is ``None``.

    Adds ``tableName``, ``__source_ts_ms``, its UTC date ``dt`` and the typed ``keys``.
    """
    require_column(records, "value", "binary", "string")
    table_filter = (
        F.col(TABLE_KEY).isNotNull()
        if tables is None
        else F.col(TABLE_KEY).isin(*tables)
    )
    return (
        with_json_fields(
            records.filter(_table_prefilter(tables)),
            {TABLE_KEY: "string", SOURCE_MS: "long", **(keys or {})},
        )
        .filter(table_filter & is_epoch_ms(F.col(SOURCE_MS)))
        .withColumnRenamed(TABLE_KEY, TABLE)
        .withColumn(DATE, utc_date(F.col(SOURCE_MS)))
    )


def parse_row_changes(
    records: DataFrame, tables: Collection[str], keys: ColumnTypes | None = None
) -> DataFrame:
    """Return the events from ``parse_changes`` that identify their source row with an integer ``id``."""
    return parse_changes(records, tables, {"id": "long", **(keys or {})}).filter(
        F.col("id").isNotNull()
    )


def _table_prefilter(tables: Collection[str] | None) -> Column:
    """Build a substring filter on the raw text to avoid parsing most messages from other tables.

    This is safe because a matching message must contain either the literal table name or a Unicode escape.
    """
    if (
        tables is None
        or len(tables) > _MAX_PREFILTERED_TABLES
        or not all(map(str.isidentifier, tables))
    ):
        return F.col("value").isNotNull()
    return reduce(
        or_, (message_text().contains(substring) for substring in (*tables, "\\u"))
    )
