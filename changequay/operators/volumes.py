"""Anomaly detection and forecasting for hourly volumes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changequay.functions.times import (
    HOUR_MS,
    floor_to,
    hour_of_day,
    hour_starts,
    is_weekend,
    day_start_ms,
    utc_date,
)
from changequay.model import SOURCE_MS, TABLE
from changequay.operators.messages import arrival_ms
from changequay.sources.file_log import filter_by_arrival_date

HOUR = "hour_start_ms"


def detect_hourly_anomalies(
    changes: DataFrame,
    tables: DataFrame,
    start_date: date,
    end_date: date,
    tolerance: float = 5,
) -> DataFrame:
    """Compare hourly counts for ``tables`` with a baseline per table, hour of day and day type (weekday or weekend).

    ``usual`` is the median and ``spread`` the median absolute deviation, so outliers do not distort the
    baseline. An hour is flagged ``high`` or ``low`` if it deviates by more than ``tolerance * (spread + 1)``.
    """
    hour = F.col(HOUR)
    counts = changes.groupBy(
        TABLE, floor_to(F.col(SOURCE_MS), HOUR_MS).alias(HOUR)
    ).count()
    baseline_window = Window.partitionBy(TABLE, hour_of_day(hour), is_weekend(hour))
    deviation = F.col("n_changes") - F.col("usual")
    threshold = tolerance * (F.col("spread") + 1)
    return (
        tables.select(TABLE, F.explode(hour_starts(start_date, end_date)).alias(HOUR))
        .join(counts, [TABLE, HOUR], "left")
        .select(TABLE, HOUR, F.zeroifnull("count").alias("n_changes"))
        .withColumn("usual", F.median("n_changes").over(baseline_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(baseline_window))
        .withColumn(
            "anomaly",
            F.when(deviation > threshold, "high").when(deviation < -threshold, "low"),
        )
    )


def forecast_hourly_volume(
    records: DataFrame, train_from: date, forecast_from: date, n_days: int = 7
) -> DataFrame:
    """Forecast each topic's hourly record count from the days before ``forecast_from``, alongside the actual counts.

    The forecast is the topic's hour-of-day mean multiplied by a day-of-week factor. Both are fitted to
    counts clipped around the median for the same hour of day and day type, so a single bulk load or outage
    does not distort the seasonality.
    """
    end = forecast_from + timedelta(days=n_days)
    hour = F.col(HOUR)
    is_training = hour < day_start_ms(forecast_from)
    counts = filter_by_arrival_date(records, train_from, end).groupBy(
        "topic", floor_to(arrival_ms(), HOUR_MS).alias(HOUR)
    )
    counts = counts.count()
    hourly_series = (
        counts.filter(is_training)
        .select("topic")
        .distinct()
        .select(
            "topic",
            F.explode(hour_starts(train_from, end - timedelta(days=1))).alias(HOUR),
        )
        .join(counts, ["topic", HOUR], "left")
        .select("topic", HOUR, F.zeroifnull("count").alias("n_records"))
        .repartition("topic")
    )

    topic_window = Window.partitionBy("topic")
    hour_window = Window.partitionBy("topic", hour_of_day(hour))
    weekday_window = Window.partitionBy("topic", F.weekday(utc_date(hour)))
    baseline_window = Window.partitionBy("topic", hour_of_day(hour), is_weekend(hour))
    train_count = F.when(is_training, F.col("n_records"))
    baseline = F.col("usual")
    threshold = 3 * F.median(F.abs(train_count - baseline)).over(baseline_window) + 1
    clipped_count = F.when(
        is_training,
        F.greatest(baseline - threshold, F.least(train_count, baseline + threshold)),
    )
    weekday_factor = F.try_divide(
        F.avg("tamed").over(weekday_window), F.avg("tamed").over(topic_window)
    )
    forecast = F.avg("tamed").over(hour_window) * F.coalesce(weekday_factor, F.lit(1.0))
    return (
        hourly_series.withColumn("usual", F.median(train_count).over(baseline_window))
        .withColumn("tamed", clipped_count)
        .select("topic", HOUR, "n_records", forecast.alias("forecast"))
        .filter(~is_training)
    )
