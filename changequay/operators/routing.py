"""Infer the source table of records that have no table tag."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changequay.functions.columns import evaluate_once, let
from changequay.functions.json_values import (
    json_type,
    top_level_values,
    extract_wide_number_texts,
)
from changequay.functions.text import decode_utf8
from changequay.model import TABLE, TABLE_KEY
from changequay.operators.joins import Lookup
from changequay.operators.messages import message_text, with_json_fields
from changequay.operators.schemas import is_payload
from changequay.workspace import checkpoint

_SMOOTHING = 0.1


def route_records(records: DataFrame, tables: Collection[str]) -> DataFrame:
    """Add ``tableName`` and keep the records for ``tables``. Tombstones are routed by their ``<table>:<id>`` key."""
    key = decode_utf8(F.col("kafka_key"))
    table_from_key = F.when(key.contains(":"), F.regexp_extract(key, r"(?s)\A(.*):", 1))
    table = F.when(F.col("value").isNull(), table_from_key).otherwise(F.col(TABLE_KEY))
    routed = with_json_fields(records, {TABLE_KEY: "string"}).select(
        *records.columns, table.alias(TABLE)
    )
    return routed.filter(F.col(TABLE).isin(*tables))


def extract_payload_shapes(records: DataFrame) -> DataFrame:
    """Return messages that have a payload, replacing ``value`` with ``__table`` and a ``shape`` feature array.

    Each payload key yields two features, one with its JSON type and one without. Metadata keys are excluded.
    """
    json_objects = with_json_fields(
        records, {TABLE_KEY: "string"}, is_object="is_object"
    ).filter("is_object")

    def build_key_features(key: Column, value: Column) -> Column:
        value_type = let(
            F.schema_of_variant(value),
            lambda variant_type: json_type(
                variant_type, extract_wide_number_texts(message_text())[key]
            ),
        )
        return F.when(
            is_payload(key),
            F.array(F.concat(F.lit("any:"), key), F.concat_ws(":", value_type, key)),
        )

    values = top_level_values(records.sparkSession, message_text())
    features = F.array_compact(
        F.map_values(F.transform_values(values, build_key_features))
    )
    shapes = json_objects.withColumn(
        "shape", evaluate_once(F.sort_array(F.flatten(features)))
    )
    return shapes.filter(F.size("shape") > 0).drop("value", "is_object")


@dataclass(frozen=True)
class TableClassifier:
    """A naive Bayes model stored as a lookup from each ``feature`` to the ``tables`` it occurs in, with log weights.

    Shapes with no known features fall back to the majority class (``commonest``), with its prior
    probability (``share``) as the confidence.
    """

    evidence: Lookup
    commonest: str | None
    share: float


def train_table_classifier(shapes: DataFrame) -> TableClassifier:
    """Fit a naive Bayes classifier to the tagged rows from ``extract_payload_shapes``.

    Identical shapes are pre-aggregated, and all features are retained.
    """
    shape_counts = checkpoint(
        shapes.filter(F.col(TABLE_KEY).isNotNull()).groupBy(TABLE_KEY, "shape").count()
    )
    features = shape_counts.select(
        TABLE_KEY, F.explode("shape").alias("feature"), "count"
    )
    features = features.groupBy(TABLE_KEY, "feature").agg(F.sum("count").alias("n"))
    n_features = features.select("feature").distinct().count()

    unseen_log_prob = F.log(
        _SMOOTHING / (F.sum(F.col("count") * F.size("shape")) + _SMOOTHING * n_features)
    )
    table_stats = Lookup.of(
        shape_counts.groupBy(TABLE_KEY).agg(
            F.sum("count").alias("n_sent"), unseen_log_prob.alias("if_unseen")
        )
    )
    weights = F.struct(
        TABLE_KEY, "n_sent", "if_unseen", F.log1p(F.col("n") / _SMOOTHING).alias("gain")
    )
    weights_by_feature = (
        table_stats.join_to(features, TABLE_KEY)
        .groupBy("feature")
        .agg(F.collect_list(weights).alias("tables"))
    )
    majority_table = F.min_by(TABLE_KEY, F.struct(-F.col("n_sent"), TABLE_KEY))
    majority_prior = F.zeroifnull(F.max("n_sent") / F.sum("n_sent"))
    return TableClassifier(
        Lookup.of(weights_by_feature),
        *table_stats.table.agg(majority_table, majority_prior).first(),
    )


def predict_tables(shapes: DataFrame, model: TableClassifier) -> DataFrame:
    """Add ``predicted_table`` and ``confidence``. Only tables that share a feature with the shape are scored."""
    shapes = checkpoint(
        shapes.withColumn("__shape_id", F.sha2(F.to_json("shape"), 256))
    )
    features = (
        shapes.select("__shape_id", "shape")
        .distinct()
        .select("__shape_id", F.explode("shape").alias("feature"))
    )
    shape_window = Window.partitionBy("__shape_id")
    score = (
        F.log(F.max("n_sent")) + F.max("n_known") * F.max("if_unseen") + F.sum("gain")
    )
    predictions = (
        model.evidence.join_to(features, "feature")
        .select(
            "__shape_id", "tables", F.count("*").over(shape_window).alias("n_known")
        )
        .select("__shape_id", "n_known", F.inline("tables"))
        .groupBy("__shape_id", TABLE_KEY)
        .agg(score.alias("score"))
        .withColumn("odds", F.exp(F.col("score") - F.max("score").over(shape_window)))
        .groupBy("__shape_id")
        .agg(
            F.min_by(TABLE_KEY, F.struct(-F.col("score"), TABLE_KEY)).alias(
                "predicted_table"
            ),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    defaults = {"predicted_table": model.commonest, "confidence": model.share}
    scored_shapes = (
        Lookup.of(predictions).join_to(shapes, "__shape_id", "left").drop("__shape_id")
    )
    return scored_shapes.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )
