"""Schema inference, validation and profiling reports for the tables in the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changequay.model import OP
from changequay.operators import schema_audit
from changequay.operators.messages import parse_changes, is_delete
from changequay.operators.sampling import estimate_column_frequencies
from changequay.plans.inputs import Inputs


def infer_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each registered table's columns, in landing order, with types compatible with all of its messages."""
    inputs = Inputs(spark, data_dir)
    return schema_audit.table_schemas(
        parse_changes(inputs.records(), inputs.registered())
    )


def schema_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a registered table's columns were added, were dropped or changed JSON type."""
    inputs = Inputs(spark, data_dir)
    return schema_audit.detect_schema_drift(
        parse_changes(inputs.records(), inputs.registered())
    )


def declared_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the declared read schemas, with their count and first occurrence."""
    inputs = Inputs(spark, data_dir)
    declared_schemas = inputs.declared()
    return schema_audit.find_schema_violations(
        parse_changes(inputs.records(), list(declared_schemas), {OP: "string"}),
        declared_schemas,
    )


def propose_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose columns to add, widen or make optional so that the declared schemas match the feed."""
    inputs = Inputs(spark, data_dir)
    changes = parse_changes(inputs.records(), inputs.registered(), {OP: "string"})
    return schema_audit.propose_schema_changes(
        changes, inputs.table("declared_columns")
    )


def column_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in any table that collide with a partition column or each other. Useful before registering a table."""
    return schema_audit.find_name_collisions(
        parse_changes(Inputs(spark, data_dir).records())
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payload column of the registered tables. Deletes are excluded because they are mostly null."""
    inputs = Inputs(spark, data_dir)
    changes = parse_changes(inputs.records(), inputs.registered(), {OP: "string"})
    return schema_audit.profile_columns(changes.filter(~is_delete()))


def csv_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that do not round-trip through plain CSV, to identify tables that need lossless landing."""
    inputs = Inputs(spark, data_dir)
    return schema_audit.find_csv_unsafe_values(
        parse_changes(inputs.records(), inputs.registered())
    )


def sampled_schema_discovery(
    spark: SparkSession, data_dir: str, per_table: int = 2_000
) -> DataFrame:
    """Estimate every table's columns and JSON types from a uniform sample of its changes."""
    return estimate_column_frequencies(Inputs(spark, data_dir).records(), per_table)
