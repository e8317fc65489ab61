"""Text decoding and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

_OUTER_WHITESPACE_PATTERN = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a URI or partition directory name. Malformed input is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def is_padded(text: Column) -> Column:
    """Check for a leading or trailing space or control character, which plain CSV would trim."""
    return (text != "") & (
        F.least(F.substring(text, 1, 1), F.substring(text, -1, 1)) <= " "
    )


def normalize_csv_text(text: Column) -> Column:
    """Trim spaces and control characters and convert empty strings to null, as a plain CSV round trip does."""
    return F.nullif(F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""), F.lit(""))


def escape_line_breaks(text: Column) -> Column:
    """Replace newlines and carriage returns with their backslash escape sequences."""
    return F.replace(
        F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")
    )


def format_audit_value(value: Column, data_type: DataType) -> Column:
    """Format a value for the audit trail. Doubles are rounded to two decimal places, half away from zero."""
    if isinstance(data_type, DoubleType):
        overflow_fallback = F.when(value.isNotNull(), F.format_string("%.2f", value))
        return F.coalesce(
            value.try_cast("decimal(38,2)").cast("string"), overflow_fallback
        )
    return value.cast("string")
