"""Strict parsing of JSON objects and type inference for their values."""

from __future__ import annotations

import json
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from changequay.functions.columns import evaluate_once, let

# Randomly generated so that messages cannot collide with or spoof these keys.
_ERROR, _FRAME, _SEAL = (f"_{secrets.token_hex(8)}" for _ in range(3))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}


def parse_json_fields(text: Column, schema: DataType | str) -> Column:
    """Parse text that is known to be a JSON object.

    Fields that are missing, null or of the wrong type become null, except that a string field
    accepts a value of any type as its JSON text.
    """
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def with_json_object(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``text`` into the struct ``output_col``, which is null unless ``text`` is exactly one JSON object.

    The struct has the fields in ``schema`` plus a sentinel field. Spark ignores trailing content after a
    top-level object, so the text is wrapped in an array whose second and last element must be a sentinel
    object. Input that closes the array early loses the sentinel and is rejected.
    """
    wrapped = F.concat(F.lit(f'{{"{_FRAME}":['), text, F.lit(f',{{"{_SEAL}":true}}]}}'))

    def parse(fields: StructType) -> Column:
        array_type = ArrayType(StructType(list(fields)).add(_SEAL, "boolean"))
        return parse_json_fields(
            wrapped, StructType().add(_FRAME, array_type).add(_ERROR, "string")
        )

    def extract_single_object(wrapper: Column) -> Column:
        # Type mismatches are reported like syntax errors; reparsing with an empty schema distinguishes them.
        is_well_formed = wrapper[_ERROR].isNull() | parse(StructType())[_ERROR].isNull()
        has_sentinel = (F.size(wrapper[_FRAME]) == 2) & F.get(wrapper[_FRAME], 1)[_SEAL]
        return F.when(has_sentinel, F.when(is_well_formed, wrapper[_FRAME][0]))

    return df.withColumn(
        output_col, evaluate_once(let(parse(schema), extract_single_object))
    )


def top_level_values(spark: SparkSession, text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to variant values, preserving key case.

    Duplicate keys keep their last value at every nesting level. For variants, Spark only supports this
    through a setting read at execution time, so this function enables it on the session and leaves it enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return let(parse_json_fields(text, "map<string,variant>"), _deduplicate_map_keys)


def top_level_texts(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to strings. Duplicate keys keep their last value."""
    return let(parse_json_fields(text, "map<string,string>"), _deduplicate_map_keys)


def _deduplicate_map_keys(parsed: Column) -> Column:
    """Keep the last entry for each key, since the JSON parser leaves duplicate keys in the map."""

    def keep_last_entries(reversed_keys: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return F.array_position(reversed_keys, entry["key"]) + index == F.size(
                reversed_keys
            )

        return F.map_from_entries(F.filter(F.map_entries(parsed), is_last))

    keys = F.map_keys(parsed)
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys),
        let(F.reverse(keys), keep_last_entries),
    ).otherwise(parsed)


def extract_wide_number_texts(text: Column) -> Column:
    """Return ``top_level_texts`` for ``json_type``. Skip parsing and return null if no number can exceed 64 bits."""
    return F.when(text.rlike(r":\s*+-?\d{19}"), top_level_texts(text))


def json_type(variant_schema: Column, raw_text: Column) -> Column:
    """Infer a value's JSON type from its ``schema_of_variant`` and its ``extract_wide_number_texts`` entry.

    Return ``integer``, ``fraction``, ``string``, ``boolean``, ``object``, ``array`` or ``null``. A
    variant does not record whether a number wider than 64 bits had a decimal point, so ``raw_text``
    is checked for those numbers only.
    """
    may_be_wide_integer = variant_schema.rlike(r"^(DOUBLE|DECIMAL\((19|[23]\d),0\))$")
    return (
        F.when(variant_schema == "BIGINT", "integer")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(may_be_wide_integer & raw_text.rlike(r"^-?\d+$"), "integer")
        .when(variant_schema.isNotNull(), "fraction")
    )


def infer_narrowest_type(variant_schema: Column, json_type_name: Column) -> Column:
    """Infer a value's narrowest column type from its ``schema_of_variant`` and ``json_type``; null for nulls."""
    return (
        F.when(variant_schema == "BIGINT", "long")
        .when(
            (json_type_name == "integer") & variant_schema.startswith("DECIMAL"),
            "decimal",
        )
        .when(json_type_name.isin("integer", "fraction"), "double")
        .when(json_type_name == "object", "struct")
        .when(json_type_name != "null", json_type_name)
    )


def fits_type(variant_schema: Column, type_name: Column) -> Column:
    """Check whether a ``schema_of_variant`` is compatible with a declared type. A null type only accepts null."""
    return (
        F.when(variant_schema == "VOID", True)
        .when(type_name == "long", variant_schema == "BIGINT")
        .when(
            type_name == "double",
            variant_schema.isin("BIGINT", "DOUBLE")
            | variant_schema.startswith("DECIMAL"),
        )
        .when(type_name == "boolean", variant_schema == "BOOLEAN")
        .otherwise(type_name.isNotNull())
    )


def as_json_text(value: Column, text: Column, key: str, only_if: Column) -> Column:
    """Restore the JSON quoting of ``value`` where it was originally a string and ``only_if`` is true.

    ``value`` is the field ``key`` of the JSON object ``text``, read as a string. The message is only
    reparsed if it contains the quoted value or an escape sequence.
    """
    may_be_string = (
        text.contains(F.concat(F.lit('"'), value, F.lit('"'))) | text.contains("\\")
    ) & only_if
    variant = parse_json_fields(text, StructType().add(key, VariantType()))[key]
    is_string = F.when(may_be_string, F.schema_of_variant(variant) == "STRING")
    return F.when(is_string, F.to_json(variant)).otherwise(value)


def with_json_value(
    spark: SparkSession, text: Column, key: str, value: Column
) -> Column:
    """Set the top-level ``key`` of the JSON object ``text`` to ``value``, preserving the types of other values."""

    def serialize_member(name: Column, parsed: Column, raw_text: Column) -> Column:
        is_lossless = F.schema_of_variant(parsed).isin("STRING", "VOID")
        json_text = F.when(is_lossless, F.to_json(parsed)).otherwise(raw_text)
        return F.when(
            name != key,
            F.concat(F.to_json(name.cast("variant")), F.lit(":"), json_text),
        )

    other_members = F.map_values(
        F.map_zip_with(
            top_level_values(spark, text), top_level_texts(text), serialize_member
        )
    )
    updated_member = F.concat(
        F.lit(f"{json.dumps(key)}:"), F.to_json(value.cast("variant"))
    )
    return F.concat(
        F.lit("{"), F.concat_ws(",", other_members, updated_member), F.lit("}")
    )
