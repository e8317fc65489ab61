"""Jobs for approximate reports, sampling and machine learning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.model import POSITION_COLUMNS, TABLE_KEY
from changequay.operators import routing, sampling, sketches, volumes
from changequay.operators.messages import parse_row_changes
from changequay.operators.versions import ROW_KEY
from changequay.plans.inputs import FIRST_DAY, Inputs
from changequay.sources.file_log import append_records, read_log, split_by_arrival
from changequay.workspace import new_folder, materialize

_LAST_WEEK_START = date(2025, 3, 24)


def approx_rows_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per table and day, then use the sketches to estimate distinct rows changed per day and week."""
    inputs = Inputs(spark, data_dir)
    daily_sketches = sketches.build_daily_id_sketches(
        parse_row_changes(inputs.records(), inputs.registered())
    )
    return sketches.estimate_daily_and_weekly_ids(
        materialize(daily_sketches, "daily-sketches")
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of capture and delivery lag per topic and day."""
    return sketches.estimate_lag_quantiles(Inputs(spark, data_dir).records())


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return the most frequent keys in each topic, with estimated counts."""
    return sketches.find_frequent_keys(Inputs(spark, data_dir).log(), share)


def sample_feed_by_row(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write a sampled log for staging with the full history of each sampled row, and count the changes per row."""
    inputs = Inputs(spark, data_dir)
    log_path = new_folder(spark, "log")
    tables = inputs.registered()
    append_records(sampling.sample_rows(inputs.records(), tables, fraction), log_path)
    return (
        parse_row_changes(read_log(spark, log_path), tables)
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("n_changes"))
    )


def route_untagged_messages(
    spark: SparkSession, data_dir: str, train_before: date = _LAST_WEEK_START
) -> DataFrame:
    """Train a classifier on the payloads of earlier tagged messages, and predict the table for all other messages."""
    earlier, later = split_by_arrival(Inputs(spark, data_dir).records(), train_before)
    earlier = routing.extract_payload_shapes(earlier)
    later = routing.extract_payload_shapes(later)
    model = routing.train_table_classifier(earlier)
    predictions = routing.predict_tables(
        later.union(earlier.filter(F.col(TABLE_KEY).isNull())), model
    )
    return predictions.select(
        *POSITION_COLUMNS,
        F.col(TABLE_KEY).alias("actual_table"),
        "predicted_table",
        "confidence",
    )


def forecast_topic_volume(
    spark: SparkSession, data_dir: str, week_from: date = _LAST_WEEK_START
) -> DataFrame:
    """Forecast a week of hourly record counts per topic from the preceding weeks, to help size landing runs."""
    return volumes.forecast_hourly_volume(
        Inputs(spark, data_dir).log(), FIRST_DAY, week_from
    )
