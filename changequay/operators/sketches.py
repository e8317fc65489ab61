"""Approximate aggregations using bounded-size sketches, which are merged before any shuffle."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changequay.functions.text import decode_utf8
from changequay.functions.times import date_literal, utc_date
from changequay.model import DATE, SOURCE_MS, TABLE
from changequay.operators.messages import arrival_ms, parse_changes, is_epoch_ms

_LOG2_HLL_BUCKETS = 14
_QUANTILE_ACCURACY = 2_000


def build_daily_id_sketches(changes_with_id: DataFrame) -> DataFrame:
    """Compute ``n_changes`` and a HyperLogLog ``sketch`` of ids (16 KiB, 0.8% standard error) per table and day."""
    return changes_with_id.groupBy(TABLE, DATE).agg(
        F.count("*").alias("n_changes"),
        F.hll_sketch_agg("id", _LOG2_HLL_BUCKETS).alias("sketch"),
    )


def estimate_distinct_ids(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each table's distinct id count (``n_rows``) over an inclusive date range, using only the sketches."""
    sketches_in_range = sketches.filter(
        F.col(DATE).between(date_literal(start_date), date_literal(end_date))
    )
    return sketches_in_range.groupBy(TABLE).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_rows")
    )


def estimate_daily_and_weekly_ids(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct id count for each sketch's day and for the rolling 7-day window ending on that day."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(TABLE, F.date_add(DATE, "age").alias(DATE))
        .agg(
            F.max(F.when(is_current_day, F.col("n_changes"))).alias("n_changes"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "rows_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("rows_week"),
        )
        .filter(F.col("n_changes").isNotNull())
    )


def estimate_lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate lag quantiles from commit to ``capture`` and to broker ``delivery``, per topic and arrival date.

    The counts and the maximum are exact. Each quantile is an observed lag with a rank error of at most 0.05%.
    """
    capture_ms = F.col("__ts_ms")
    commit_ms = F.col(SOURCE_MS)
    lags = parse_changes(records, keys={"__ts_ms": "long"}).select(
        "topic",
        utc_date(arrival_ms()).alias("arrival_date"),
        F.when(is_epoch_ms(capture_ms), capture_ms - commit_ms).alias("capture"),
        (arrival_ms() - commit_ms).alias("delivery"),
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        lags.unpivot(
            ["topic", "arrival_date"], ["capture", "delivery"], "lag_kind", "lag"
        )
        .filter(F.col("lag").isNotNull())
        .groupBy("topic", "arrival_date", "lag_kind")
        .agg(
            F.count("*").alias("n_lags"),
            F.count_if(F.col("lag") < 0).alias("n_negative"),
            F.max("lag").alias("max_ms"),
            *(
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_keys(records: DataFrame, min_share: float) -> DataFrame:
    """Find keys that account for at least ``min_share`` of a topic's keyed records, using a frequent-items sketch.

    The count error is less than a fifth of that share, so no key below half of ``min_share`` is reported.
    """
    threshold = 0.75 * min_share
    n_reported = math.ceil(2 / min_share)
    n_tracked = math.ceil(16 / min_share)
    top_keys = F.expr(f"approx_top_k(hex(kafka_key), {n_reported}, {n_tracked})")
    return (
        records.filter(F.col("kafka_key").isNotNull())
        .groupBy("topic")
        .agg(F.count("*").alias("n_keyed"), top_keys.alias("top"))
        .select("topic", "n_keyed", F.inline("top"))
        .filter(F.col("count") >= threshold * F.col("n_keyed"))
        .select(
            "topic",
            decode_utf8(F.unhex("item")).alias("key_text"),
            "n_keyed",
            F.col("count").alias("est_records"),
        )
    )
