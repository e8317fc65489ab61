"""Column expressions for parsing the fields of individual CSV lines.

Spark's CSV reader needs the number of fields in advance and accepts ``TRUE`` or ``1d`` as typed
values. Auditing landed files requires per-line field counts and strict type checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changequay.functions.text import normalize_csv_text

_COMMA_AND_FIELD = r'(?s),((?:"(?:[^"\\]++|\\.?)*+)?[^,]*+)'
_QUOTED_PART = r'(?s)\A"((?:[^"\\]++|\\.?)*+)"?'
_TYPE_PATTERNS = {
    "long": r"\A-?\d+\z",
    "decimal": r"\A-?\d+\z",
    "double": r"\A[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\z",
    "boolean": r"\A(true|false)\z",
    "nested": r"\A[\[{]",
}
READABLE_TYPES = tuple(_TYPE_PATTERNS)
"""Non-string types that a field can be parsed as. ``nested`` is a JSON object or array."""


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. An unclosed quote extends to the end of the line.

    Regex extraction is only used for lines that contain a quote. Access the result with ``field_at``.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD)
    )
    return F.when(
        line.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(line, ","))


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the ``split_line`` field at ``index``, or null if it is missing or empty (even if quoted)."""
    field = F.get(fields, index)
    return F.when(field != "", field)


def _unquote_field(field: Column) -> Column:
    unquoted = F.regexp_replace(
        F.regexp_replace(field, _QUOTED_PART, "$1"), r'\\(["\\])', "$1"
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_header(header: Column) -> Column:
    """Parse a header line into an array of column names."""
    return split_line(header)


def cast_field(text: Column, type_name: str) -> Column:
    """Cast a field to the named type, returning null if it does not match that type's format."""
    if type_name == "string":
        return text
    if type_name == "boolean":
        return F.when(text == "true", True).when(text == "false", False)
    value = text.try_cast("decimal(38,0)" if type_name == "decimal" else type_name)
    is_valid_format = text.rlike(_TYPE_PATTERNS[type_name])
    if type_name == "long":
        is_valid_format = (value.cast("string") == text) | is_valid_format
    return F.when(is_valid_format, value)


def is_castable(text: Column, type_name: str) -> Column:
    """Check whether ``text``, once written to CSV, could be read as ``type_name`` (one of ``READABLE_TYPES``)."""
    return normalize_csv_text(text).rlike(_TYPE_PATTERNS[type_name])
