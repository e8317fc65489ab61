"""Hash-based sampling of the change feed, deterministic across runs and task retries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changequay.model import POSITION_COLUMNS, TABLE
from changequay.operators.messages import parse_changes, parse_row_changes
from changequay.operators.schemas import explode_values
from changequay.workspace import prepare_join_lookup

_PILOT_FRACTION = 1 / 16


def sample_rows(
    records: DataFrame, tables: Collection[str], fraction: float
) -> DataFrame:
    """Sample a ``fraction`` of the source rows by hashing table and id, and return all their records unchanged."""
    return (
        parse_row_changes(records, tables)
        .filter(_uniform_hash(TABLE, "id") < fraction)
        .select(*records.columns)
    )


def sample_changes(records: DataFrame, per_table: int) -> DataFrame:
    """Return a uniform sample of exactly ``per_table`` changes per table, or all changes if a table has fewer.

    The changes with the lowest hashes are selected. A pilot sample of the lowest hashes gives each large
    table a threshold known to include enough changes, so only those are shuffled and ranked.
    """
    hash_value = F.col("draw")
    hashed_records = records.withColumn("draw", _uniform_hash(*POSITION_COLUMNS))
    thresholds = (
        parse_changes(hashed_records.filter(hash_value < _PILOT_FRACTION))
        .groupBy(TABLE, F.floor(F.log2(hash_value)))
        .agg(F.count("*").alias("n_changes"), F.max(hash_value).alias("limit"))
        .withColumn(
            "n_up_to_limit",
            F.sum("n_changes").over(Window.partitionBy(TABLE).orderBy("limit")),
        )
        .filter(F.col("n_up_to_limit") >= per_table)
        .groupBy(TABLE)
        .agg(F.min("limit").alias("limit"))
    )
    return (
        parse_changes(hashed_records)
        .join(prepare_join_lookup(thresholds), TABLE, "left")
        .filter(F.col("limit").isNull() | (hash_value <= F.col("limit")))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(TABLE).orderBy(hash_value, *POSITION_COLUMNS)
            ),
        )
        .filter(F.col("rank") <= per_table)
        .drop("draw", "limit", "rank")
    )


def estimate_column_frequencies(records: DataFrame, per_table: int) -> DataFrame:
    """Estimate from a sample the fraction of each table's changes that have each payload column and JSON type."""
    sample = sample_changes(records, per_table).withColumn(
        "n_sampled", F.count("*").over(Window.partitionBy(TABLE))
    )
    return (
        explode_values(sample, TABLE, "n_sampled")
        .groupBy(TABLE, "column_name", "json_type", "n_sampled")
        .agg((F.count("*") / F.col("n_sampled")).alias("est_share"))
    )


def _uniform_hash(*columns: str) -> Column:
    """Hash ``columns`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
