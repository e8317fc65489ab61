"""Schema audits and column profiling for source tables. The input is the result of ``parse_changes``."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changequay.functions.columns import literal, concat_sorted_distinct
from changequay.functions.grouping import (
    merge_time_range_aggs,
    source_time_range_aggs,
    sum_columns,
)
from changequay.functions.json_values import fits_type
from changequay.functions.text import is_padded
from changequay.model import DATE, METADATA_KEYS, OP, SOURCE_MS, TABLE, TABLE_KEY
from changequay.operators.messages import is_delete, message_text
from changequay.operators.schemas import explode_values, infer_column_types, is_payload
from changequay.sources.registry import NON_STRING_TYPES, DeclaredSchema

_COLUMN_KEY = (TABLE, "column_name")


def table_schemas(changes: DataFrame) -> DataFrame:
    """List each table's columns, including metadata, with their ``ordinal`` by name and inferred ``data_type``."""
    ordinal = F.row_number().over(Window.partitionBy(TABLE).orderBy("column_name"))
    return infer_column_types(changes, TABLE).select(
        *_COLUMN_KEY, ordinal.alias("ordinal"), "data_type"
    )


def build_type_catalog(changes: DataFrame) -> DataFrame:
    """Return the change count and source time range per payload column and JSON type. Supports streaming input."""
    return (
        explode_values(changes, TABLE, SOURCE_MS)
        .groupBy(*_COLUMN_KEY, "json_type")
        .agg(F.count("*").alias("n_changes"), *source_time_range_aggs())
    )


def detect_schema_drift(changes: DataFrame) -> DataFrame:
    """Find payload columns that were ``added``, ``dropped`` or ``retyped`` since a table's previous active day."""
    name = F.col("column_name")
    # Every change has the table key, so including it preserves days that have no payload columns.
    types_by_day = (
        explode_values(changes, TABLE, DATE, metadata=[TABLE_KEY])
        .select(
            TABLE, DATE, name, F.nullif("json_type", F.lit("null")).alias("json_type")
        )
        .distinct()
        .groupBy(TABLE, DATE, name)
        .agg(concat_sorted_distinct(F.collect_list("json_type")).alias("types"))
        .groupBy(TABLE, DATE)
        .agg(F.map_from_entries(F.collect_list(F.struct(name, "types"))).alias("today"))
    )
    old_types = F.col("before")[name]
    new_types = F.col("today")[name]
    drift = (
        F.when(old_types.isNull(), "added")
        .when(new_types.isNull(), "dropped")
        .when(
            (old_types != new_types) & (old_types != "") & (new_types != ""), "retyped"
        )
    )
    return (
        types_by_day.withColumn(
            "before", F.lag("today").over(Window.partitionBy(TABLE).orderBy(DATE))
        )
        .withColumn(
            "column_name",
            F.explode(F.array_union(F.map_keys("before"), F.map_keys("today"))),
        )
        .filter(is_payload(name) & drift.isNotNull())
        .select(
            TABLE,
            DATE,
            name,
            drift.alias("drift"),
            old_types.alias("old_types"),
            new_types.alias("new_types"),
        )
    )


def find_schema_violations(
    changes: DataFrame, schemas: Mapping[str, DeclaredSchema]
) -> DataFrame:
    """Return the count and time range of ``missing``, ``wrong_type`` and ``undeclared`` violations per column.

    ``changes`` must include ``__op``, because a delete may leave required columns null.
    """
    name = F.col("column_name")
    types = literal(
        {table: schema.columns for table, schema in schemas.items()},
        "map<string, map<string, string>>",
    )
    required = {table: sorted(schema.required) for table, schema in schemas.items()}
    required = literal(required, "map<string, array<string>>")[F.col(TABLE)]
    declared_type = types[F.col(TABLE)][name]
    actual_type = F.coalesce("held_as", F.lit("VOID"))
    violation = (
        F.when(declared_type.isNull(), F.when(is_payload(name), "undeclared"))
        .when(~fits_type(actual_type, declared_type), "wrong_type")
        .when(
            (actual_type == "VOID")
            & F.array_contains(required, name)
            & ~F.col("is_delete"),
            "missing",
        )
    )
    declared_metadata = [
        key
        for key in METADATA_KEYS
        if any(key in schema.columns for schema in schemas.values())
    ]
    # Pre-aggregate by value type so the rules are evaluated on only a few rows per column.
    return (
        explode_values(
            changes, TABLE, SOURCE_MS, OP, metadata=declared_metadata, expected=required
        )
        .groupBy(*_COLUMN_KEY, "held_as", is_delete().alias("is_delete"))
        .agg(F.count("*").alias("n_changes"), *source_time_range_aggs())
        .filter(violation.isNotNull())
        .groupBy(*_COLUMN_KEY, violation.alias("violation"))
        .agg(*sum_columns("n_changes"), *merge_time_range_aggs())
    )


def propose_schema_changes(
    changes: DataFrame, declared_columns: DataFrame
) -> DataFrame:
    """Propose the minimal update to ``declared_columns`` that lets ``changes`` pass schema validation.

    Each column's ``action`` is ``add``, ``widen`` (its type), ``relax`` (make it nullable) or ``keep``. Integers
    beyond 64 bits become strings to avoid losing precision. ``changes`` must include ``__op``.
    """
    name = F.col("column_name")
    json_type = F.col("json_type")
    inferred_type = (
        F.when(F.col("held_as") == "BIGINT", "long")
        .when(json_type == "fraction", "double")
        .when(json_type == "boolean", "boolean")
        .when(json_type != "null", "string")
    )
    observed_columns = (
        explode_values(changes, TABLE, OP, metadata=[OP, SOURCE_MS])
        .groupBy(
            F.col(TABLE).alias("table_name"), name, inferred_type.alias("own_type")
        )
        .agg(F.count_if(~is_delete() & (json_type != "null")).alias("n_filled"))
        .groupBy("table_name", name)
        .agg(F.collect_list("own_type").alias("own_types"), *sum_columns("n_filled"))
    )

    declared_type = F.when(
        ~F.col("data_type").isin(*NON_STRING_TYPES), "string"
    ).otherwise(F.col("data_type"))
    types = concat_sorted_distinct(
        F.array_append(F.coalesce("own_types", F.array()), declared_type)
    )
    data_type = (
        F.when(types.isin(*NON_STRING_TYPES), types)
        .when(types == "double,long", "double")
        .otherwise("string")
    )
    # Every change has a source time, so the highest non-null count is the table's row count, excluding deletes.
    n_rows = F.zeroifnull(F.max("n_filled").over(Window.partitionBy("table_name")))
    is_required = (F.zeroifnull("n_filled") == n_rows) & F.coalesce(
        "is_required", n_rows > 0
    )
    action = (
        F.when(declared_type.isNull(), "add")
        .when(data_type != declared_type, "widen")
        .when(is_required != F.col("is_required"), "relax")
        .otherwise("keep")
    )
    return observed_columns.join(
        declared_columns, ["table_name", "column_name"], "full"
    ).select(
        "table_name",
        name,
        data_type.alias("data_type"),
        is_required.alias("is_required"),
        action.alias("action"),
    )


def find_name_collisions(changes: DataFrame) -> DataFrame:
    """Find keys that match a partition column (``reserved``) or another key (``case_twin``), ignoring ASCII case."""
    lowercase_name = F.translate(
        "column_name", string.ascii_uppercase, string.ascii_lowercase
    )
    collisions = F.array(
        F.when(lowercase_name.isin(DATE.lower(), TABLE.lower()), "reserved"),
        F.when(
            F.count("*").over(Window.partitionBy(TABLE, lowercase_name)) > 1,
            "case_twin",
        ),
    )
    return (
        changes.select(
            TABLE,
            F.explode(F.array_distinct(F.json_object_keys(message_text()))).alias(
                "column_name"
            ),
        )
        .groupBy(*_COLUMN_KEY)
        .agg(F.count("*").alias("n_changes"))
        .withColumn("clashes", collisions)
        .select(
            *_COLUMN_KEY,
            F.explode(F.array_compact("clashes")).alias("clash"),
            "n_changes",
        )
    )


def profile_columns(changes: DataFrame) -> DataFrame:
    """Profile each payload column: missing, null and non-null counts, numeric range and string statistics."""
    name = F.col("column_name")
    json_type = F.col("json_type")
    number = F.when(
        json_type.isin("integer", "fraction"), F.col("json_value").cast("double")
    )
    stats_by_string = (
        explode_values(changes, TABLE, metadata=[TABLE_KEY])
        .select(
            *_COLUMN_KEY,
            _string_value().alias("text"),
            number.alias("number"),
            (json_type == "null").alias("is_null"),
        )
        .groupBy(*_COLUMN_KEY, "text")
        .agg(
            F.count_if("is_null").alias("n_null"),
            F.count_if(~F.col("is_null")).alias("n_filled"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )
    profiles = stats_by_string.groupBy(*_COLUMN_KEY).agg(
        *sum_columns("n_null", "n_filled"),
        F.min("min_number").alias("min_number"),
        F.max("max_number").alias("max_number"),
        F.count("text").alias("n_distinct_strings"),
        F.max(F.length("text")).alias("max_length"),
    )
    # Every change has the table key, so its count gives the table's total without a second scan.
    n_present = F.col("n_null") + F.col("n_filled")
    n_absent = F.max(n_present).over(Window.partitionBy(TABLE)) - n_present
    return profiles.select(
        *_COLUMN_KEY, n_absent.alias("n_absent"), *profiles.columns[2:]
    ).filter(is_payload(name))


def find_csv_unsafe_values(changes: DataFrame) -> DataFrame:
    """Count the values that plain CSV would nullify, trim, split or reject, for each affected payload column."""
    text = F.col("text")
    conditions = {
        "n_empty": text == "",
        "n_padded": is_padded(text),
        "n_multiline": text.contains("\n") | text.contains("\r"),
        "n_nested": F.col("json_type").isin("object", "array"),
    }
    conditions["n_at_risk"] = F.greatest(*conditions.values())
    return (
        explode_values(changes, TABLE)
        .withColumn("text", _string_value())
        .groupBy(*_COLUMN_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter(F.col("n_at_risk") > 0)
    )


def _string_value() -> Column:
    return F.when(F.col("json_type") == "string", F.col("json_value").cast("string"))
