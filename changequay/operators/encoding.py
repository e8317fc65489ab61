"""Encode table rows or landed lines as change events to bootstrap a feed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import column, literal
from changequay.functions.csv_fields import cast_field
from changequay.model import METADATA_KEYS, SOURCE_MS, TABLE, TABLE_KEY
from changequay.operators.landed_rows import (
    field_called,
    matches_header,
    named_field,
    split_data_lines,
)
from changequay.operators.messages import is_epoch_ms
from changequay.sources.registry import NON_STRING_TYPES, DeclaredSchema

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def build_change_event(
    payload_cols: Sequence[str],
    table: str,
    source_ms: Column | int,
    op: Column | str = "c",
    source_name: Column | str = "extract",
    source_schema: Column | str = "public",
    lsn: Column | int = 0,
    tx_id: Column | int = 0,
) -> Column:
    """Build a flat JSON object from ``payload_cols`` and the nine metadata keys.

    Nulls are written at every level, objects and arrays stay nested, and timestamps are formatted as UTC
    strings with second precision. Each metadata argument is a literal or a column.
    """
    if conflicts := sorted(set(payload_cols) & set(METADATA_KEYS)):
        raise ValueError(f"payload columns {conflicts} have the names of metadata keys")
    metadata = {
        "__op": op,
        "__table": table,
        "__name": source_name,
        "__source_schema": source_schema,
        "__lsn": lsn,
        "__txId": tx_id,
        "__source_ts_ms": source_ms,
        "__ts_ms": source_ms,
        "__deleted": F.lit(op).eqNullSafe("d").cast("string"),
    }
    event = F.struct(
        *map(column, payload_cols),
        *(F.lit(value).alias(key) for key, value in metadata.items()),
    )
    return F.to_json(event, _JSON_OPTIONS)


def encode_changes(
    df: DataFrame,
    topic: str,
    table: str,
    source_ms: Column | int,
    op: Column | str = "c",
) -> DataFrame:
    """Encode each row as a ``topic`` and ``value`` record, ready to publish, with all columns as the payload."""
    return df.select(
        F.lit(topic).alias("topic"),
        build_change_event(df.columns, table, source_ms, op).alias("value"),
    )


def build_record_key(table: Column | str, row_id: Column) -> Column:
    """Build the ``<table>:<id>`` key that keeps a row's changes in one partition; null if the id is null."""
    return F.concat(F.lit(table), F.lit(":"), row_id.cast("string"))


def encode_landed_lines(
    lines: DataFrame, schemas: Mapping[str, DeclaredSchema]
) -> DataFrame:
    """Encode each landed line that matches its header and has a valid source timestamp.

    Returns ``kafka_key``, ``value``, the source timestamp, the file path and the line number. Each header column
    becomes a JSON field of its declared type. Undeclared columns are strings, except for ``id`` and the source
    timestamp, which are longs. A field that is empty or cannot be cast to its type becomes a JSON null.
    """
    column_types = literal(
        {table: schema.columns for table, schema in schemas.items()},
        "map<string, map<string, string>>",
    )

    def parse_field(name: Column) -> Column:
        field_type = F.coalesce(
            column_types[F.col(TABLE)][name], F.when(name.isin("id", SOURCE_MS), "long")
        )
        text = field_called(name)
        casts = {dtype: cast_field(text, dtype) for dtype in NON_STRING_TYPES}
        casts["double"] = F.when(F.abs(casts["double"]) < math.inf, casts["double"])
        value = F.when(
            field_type.isNull() | (field_type == "string"), text.cast("variant")
        )
        return reduce(
            lambda acc, dtype: acc.when(
                field_type == dtype, casts[dtype].cast("variant")
            ),
            NON_STRING_TYPES,
            value,
        )

    def to_json_field(name: Column, value: Column) -> Column:
        return F.concat(
            F.to_json(name.cast("variant")),
            F.lit(":"),
            F.coalesce(F.to_json(value), F.lit("null")),
        )

    json_fields = F.transform(
        F.array_except("names", F.lit([TABLE_KEY])),
        lambda name: to_json_field(name, parse_field(name)),
    )
    event = F.format_string(
        "{%s}",
        F.concat_ws(
            ",",
            to_json_field(F.lit(TABLE_KEY), F.col(TABLE).cast("variant")),
            json_fields,
        ),
    )
    valid_lines = split_data_lines(lines).filter(
        matches_header() & is_epoch_ms(named_field(SOURCE_MS, "long"))
    )
    key = build_record_key(F.col(TABLE), parse_field(F.lit("id"))).alias("kafka_key")
    return valid_lines.select(
        key,
        event.alias("value"),
        named_field(SOURCE_MS, "long"),
        "file_path",
        "line_no",
    )
