"""Schema inference for JSON messages, and parsing of messages into typed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from changequay.execution import CASE_SENSITIVE, collect_bounded, session_settings
from changequay.functions.columns import (
    SCALAR_TYPES,
    ColumnTypes,
    evaluate_once,
    require_column,
    require_only_column,
    build_struct_type,
)
from changequay.functions.json_values import (
    json_type,
    infer_narrowest_type,
    parse_json_fields,
    top_level_texts,
    top_level_values,
    extract_wide_number_texts,
    with_json_object,
)
from changequay.functions.times import local_date
from changequay.model import (
    CAPTURE_KEYS,
    CORRUPT_RECORD,
    DATE,
    METADATA_KEYS,
    SOURCE_MS,
    TABLE,
    TABLE_KEY,
)
from changequay.operators.messages import parse_changes, decode_value, message_text
from changequay.workspace import checkpoint, new_folder


def explode_values(
    messages: DataFrame,
    *keep_cols: str,
    metadata: Collection[str] = (),
    expected: Column | None = None,
) -> DataFrame:
    """Explode each message into one row per payload key and per key listed in ``metadata``.

    Returns ``column_name``, the variant ``json_value``, its SQL type (``held_as``) and its
    ``json_type``. Keys in the ``expected`` array that are missing from a message get a row with nulls.
    """
    names = F.map_keys("sent")
    values = F.map_values("sent")
    if expected is not None:
        names = F.concat(names, F.array_except(expected, names))
    name, text = F.col("column_name"), message_text()
    parsed = F.inline(
        F.array(
            F.struct(
                top_level_values(messages.sparkSession, text),
                extract_wide_number_texts(text),
            )
        )
    )
    return (
        messages.select(*keep_cols, parsed.alias("sent", "spellings"))
        .select(
            *keep_cols,
            "spellings",
            F.inline(F.arrays_zip(names, values)).alias("column_name", "json_value"),
        )
        .filter(is_payload(name) | name.isin(*metadata))
        .withColumn("held_as", evaluate_once(F.schema_of_variant("json_value")))
        .withColumn(
            "json_type",
            evaluate_once(json_type(F.col("held_as"), F.col("spellings")[name])),
        )
        .drop("spellings")
    )


def is_payload(key: Column) -> Column:
    """Return whether a top-level key is a column of the source row rather than metadata."""
    return ~key.isin(*METADATA_KEYS)


def infer_column_types(messages: DataFrame, *group_cols: str) -> DataFrame:
    """Infer the ``data_type`` of every top-level key, grouped by ``group_cols``, in a single pass.

    Integers widen from ``long`` to ``decimal`` and, like fractions, to ``double``. Booleans, objects
    and arrays map to ``boolean``, ``struct`` and ``array``. Other mixed or all-null columns become ``string``.
    """
    narrowest_type = infer_narrowest_type(F.col("held_as"), F.col("json_type"))
    observed_types = F.collect_set("own_type")

    def is_mix_of(*type_names: str) -> Column:
        return (F.size(observed_types) > 1) & F.forall(
            observed_types, lambda type_name: type_name.isin(*type_names)
        )

    widest_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(is_mix_of("long", "decimal"), "decimal")
        .when(is_mix_of("long", "decimal", "double"), "double")
        .otherwise("string")
    )
    return (
        explode_values(messages, *group_cols, metadata=METADATA_KEYS)
        .select(*group_cols, "column_name", narrowest_type.alias("own_type"))
        .distinct()
        .groupBy(*group_cols, "column_name")
        .agg(widest_type.alias("data_type"))
    )


def infer_schema(messages: DataFrame, hints: ColumnTypes | None = None) -> StructType:
    """Infer a single schema for all ``messages``, with columns sorted by name.

    The schema includes ``_corrupt_record`` only if some message is not a JSON object. ``hints`` override
    inferred types, and hinted columns are included even if no message has them.
    """
    require_only_column(messages, "value", "string")
    parsed_messages = with_json_object(
        _drop_blank_messages(messages), F.col("value"), StructType(), "parsed"
    )
    objects = parsed_messages.select(
        F.when(F.col("parsed").isNull(), f'{{"{CORRUPT_RECORD}":""}}')
        .otherwise(F.col("value"))
        .alias("value")
    )
    dtypes = {
        **dict(collect_bounded(infer_column_types(objects), "columns")),
        **(hints or {}),
    }
    nested_types = _infer_nested_types(
        objects, [name for name, dtype in dtypes.items() if dtype not in SCALAR_TYPES]
    )
    types = {
        name: SCALAR_TYPES[dtype]
        for name, dtype in dtypes.items()
        if name not in nested_types
    } | nested_types
    return StructType([StructField(name, types[name]) for name in sorted(types)])


def _infer_nested_types(objects: DataFrame, keys: Sequence[str]) -> dict[str, DataType]:
    """Infer object and array types with Spark's JSON reader. It requires files, so the values are staged first."""
    if not keys:
        return {}
    spark = objects.sparkSession
    staging_dir = new_folder(spark, "nested-values")
    position = F.array_position(F.lit(list(keys)), F.col("key"))
    # The reader rejects duplicate keys. Normalize only values that have them, as reserializing turns 7.0 into 7.
    raw_json = F.col("value")
    normalized = F.to_json(
        top_level_values(spark, F.format_string('{"v":%s}', raw_json))["v"]
    )
    n_keys, n_distinct = (
        F.regexp_count(text, F.lit(r'"\s*:')) for text in (raw_json, normalized)
    )
    (
        objects.select(F.explode(top_level_texts(raw_json)))
        .filter((position > 0) & raw_json.isNotNull())
        .select(
            F.format_string(
                '{"%d":%s}',
                position,
                F.when(n_distinct < n_keys, normalized).otherwise(raw_json),
            )
        )
        .write.text(staging_dir)
    )
    with session_settings(spark, CASE_SENSITIVE):
        inferred_types = {
            field.name: field.dataType for field in spark.read.json(staging_dir).schema
        }
    return {
        key: inferred_types.get(str(i), StringType())
        for i, key in enumerate(keys, start=1)
    }


def json_to_columns(
    messages: DataFrame, schema: StructType | ColumnTypes | None = None
) -> DataFrame:
    """Parse each top-level key into a typed column. If ``schema`` is omitted, it is inferred (batch input only).

    If the schema has ``_corrupt_record``, a message that is not a JSON object becomes a row of nulls
    with its text in that column. A type mismatch nulls only the affected field. Blank messages are dropped.
    """
    require_only_column(messages, "value", "string")
    if schema is None:
        schema = infer_schema(messages)
    elif not isinstance(schema, StructType):
        schema = build_struct_type(schema)
    messages = _drop_blank_messages(messages)
    if CORRUPT_RECORD not in schema.names:
        return messages.select(
            F.inline(F.array(parse_json_fields(F.col("value"), schema)))
            if schema.names
            else []
        )

    data_schema = StructType(
        [field for field in schema if field.name != CORRUPT_RECORD]
    )
    parsed, rows = F.col("parsed"), with_json_object(
        messages, F.col("value"), data_schema, "parsed"
    )
    # Access fields by position, because names that differ only in case would be ambiguous.
    indexed_fields = [
        StructField(str(i), field.dataType)
        for i, field in enumerate(rows.schema["parsed"].dataType)
    ]
    rows = rows.withColumn("parsed", parsed.cast(StructType(indexed_fields)))
    columns = {name: parsed[str(i)] for i, name in enumerate(data_schema.names)}
    columns[CORRUPT_RECORD] = F.when(parsed.isNull(), F.col("value"))
    return rows.select([columns[name].alias(name) for name in schema.names])


def _drop_blank_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("value").rlike(r"[^ \t\r\n]"))


def with_source_date(rows: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Add ``dt``, the date of ``__source_ts_ms`` in ``time_zone`` (the session time zone by default)."""
    require_column(rows, SOURCE_MS, "bigint")
    return rows.withColumn(DATE, local_date(F.col(SOURCE_MS), time_zone))


def rename_table_column(rows: DataFrame) -> DataFrame:
    """Rename ``__table`` to ``tableName``, keeping its position and dropping any payload column of that name."""
    require_column(rows, TABLE_KEY, "string")
    return rows.drop(TABLE).withColumnRenamed(TABLE_KEY, TABLE)


def drop_capture_metadata(rows: DataFrame) -> DataFrame:
    """Drop the metadata columns that only the CDC connector needs, if present."""
    return rows.drop(*CAPTURE_KEYS)


def as_landed_rows(rows: DataFrame, time_zone: str | None = "UTC") -> DataFrame:
    """Convert one table's parsed changes to the landing format: with ``dt`` and ``tableName``, no capture metadata."""
    return drop_capture_metadata(rename_table_column(with_source_date(rows, time_zone)))


def parse_table_changes(
    records: DataFrame, table: str, hints: ColumnTypes | None = None
) -> DataFrame:
    """Parse one table's changes from a batch into typed rows with an inferred schema. Names are case-sensitive."""
    messages = checkpoint(decode_value(parse_changes(records, [table])))
    schema = infer_schema(
        messages, {TABLE_KEY: "string", SOURCE_MS: "long", **(hints or {})}
    )
    with session_settings(records.sparkSession, CASE_SENSITIVE):
        return as_landed_rows(json_to_columns(messages, schema))
