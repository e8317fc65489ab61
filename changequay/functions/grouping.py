"""Shared aggregation helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import struct_of
from changequay.model import SOURCE_MS


def keep_min_by_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Keep the row with the lowest ``rank`` per key. Unlike a window, this reduces hot keys before the shuffle."""
    non_key_struct = struct_of(name for name in df.columns if name not in keys)
    return (
        df.groupBy(*keys)
        .agg(F.min_by(non_key_struct, rank).alias("__kept"))
        .select(*keys, "__kept.*")
    )


def source_time_range_aggs() -> list[Column]:
    """Return aggregates for a group's earliest (``first_ms``) and latest (``last_ms``) source timestamps."""
    return [F.min(SOURCE_MS).alias("first_ms"), F.max(SOURCE_MS).alias("last_ms")]


def merge_time_range_aggs() -> list[Column]:
    """Return aggregates that merge the time ranges produced by ``source_time_range_aggs``."""
    return [F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name and defaulting to 0 if it has no non-null values."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]
