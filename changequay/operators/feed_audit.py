"""Change feed audits: record counts, table coverage, transactions, late arrivals and delivery gaps."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changequay.functions.columns import concat_sorted_distinct
from changequay.functions.grouping import source_time_range_aggs, sum_columns
from changequay.functions.times import MINUTE_MS, floor_to, utc_date
from changequay.model import DATE, LSN, OP, SOURCE_MS, TABLE, TX_ID
from changequay.operators.messages import (
    LANDABLE,
    REJECTION_REASONS,
    TOMBSTONE,
    arrival_ms,
    parse_changes,
    classify,
    total_value_bytes,
)
from changequay.workspace import checkpoint, prepare_join_lookup


def count_outcomes_by_day(records: DataFrame, tables: Collection[str]) -> DataFrame:
    """Count records by ``classify`` outcome for each topic and UTC arrival date."""
    count_names = {
        TOMBSTONE: "n_tombstones",
        **{outcome: f"n_{outcome}" for outcome in (*REJECTION_REASONS, LANDABLE)},
    }
    count_aggs = (
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in count_names.items()
    )
    return (
        classify(records, tables)
        .groupBy("topic", utc_date(arrival_ms()).alias("arrival_date"))
        .agg(F.count("*").alias("n_records"), *count_aggs)
    )


def compute_table_coverage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Label each table ``landed`` (in feed and registry), ``discarded`` (feed only) or ``absent`` (registry only)."""
    feed_stats = parse_changes(records).groupBy(TABLE)
    feed_stats = feed_stats.agg(
        F.count("*").alias("n_changes"),
        F.count_distinct("topic").alias("n_topics"),
        total_value_bytes().alias("n_bytes"),
        *source_time_range_aggs(),
    )
    registered = registry.select(
        F.col("table_name").alias(TABLE), F.lit(True).alias("is_registered")
    )
    coverage = (
        F.when(F.col("n_changes").isNull(), "absent")
        .when(F.col("is_registered"), "landed")
        .otherwise("discarded")
    )
    return (
        feed_stats.join(registered, TABLE, "full")
        .select(TABLE, coverage.alias("coverage"), *feed_stats.columns[1:])
        .fillna(0, ["n_changes", "n_topics", "n_bytes"])
    )


def rollup_operations(records: DataFrame, tables: Collection[str]) -> DataFrame:
    """Count changes by operation and distinct affected rows per table and day, per table, and overall."""
    op = F.col(OP)
    count_aggs = {
        "n_changes": F.count("*"),
        "n_creates": F.count_if(op == "c"),
        "n_updates": F.count_if(op == "u"),
        "n_deletes": F.count_if(op == "d"),
        "n_other": F.count_if(op.isNull() | ~op.isin("c", "u", "d")),
    }
    rolled_up = (
        parse_changes(records, tables, {OP: "string", "id": "long"})
        .groupBy(TABLE, DATE, "id")
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
        .withColumn("row_table", F.col(TABLE))
        .rollup(TABLE, DATE)
        .agg(
            *sum_columns(*count_aggs),
            F.count_distinct("row_table", "id").alias("n_rows_touched"),
        )
    )
    # A rollup of empty input has no grand total row, so add a placeholder to guarantee one.
    placeholder_row = records.sparkSession.range(1).select()
    totals = sum_columns(*count_aggs, "n_rows_touched")
    return (
        rolled_up.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy(TABLE, DATE)
        .agg(*totals)
    )


def summarize_transactions(records: DataFrame) -> DataFrame:
    """Summarize each source transaction per topic: size, LSN range, commit time and when it had fully arrived."""
    by_change = (
        parse_changes(records, keys={TX_ID: "long", LSN: "long"})
        .dropna(subset=[TX_ID, LSN])
        .groupBy("topic", F.col(TX_ID).alias("tx_id"), LSN)
        .agg(
            F.count("*").alias("n_messages"),
            F.sort_array(F.collect_set(TABLE)).alias("tables"),
            F.sort_array(F.collect_set("kafka_partition")).alias("partitions"),
            F.max(SOURCE_MS).alias("commit_ms"),
            F.min(arrival_ms()).alias("arrival_ms"),
        )
    )
    # The sets hold table names and partition numbers, so they stay small regardless of transaction size.
    return by_change.groupBy("topic", "tx_id").agg(
        *sum_columns("n_messages"),
        F.count("*").alias("n_changes"),
        F.min(LSN).alias("first_lsn"),
        F.max(LSN).alias("last_lsn"),
        concat_sorted_distinct(F.flatten(F.collect_set("tables"))).alias("table_names"),
        F.size(F.array_distinct(F.flatten(F.collect_set("partitions"))))
        .cast("long")
        .alias("n_partitions"),
        F.max("commit_ms").alias("commit_ms"),
        F.max("arrival_ms").alias("complete_ms"),
    )


def compute_lateness_by_date(records: DataFrame, tables: Collection[str]) -> DataFrame:
    """Count changes that arrived on a later day, per table and source date, with the p99 and last arrival times."""
    arrivals = checkpoint(
        parse_changes(records, tables).select(TABLE, DATE, arrival_ms().alias("ms"))
    )
    days_late = F.greatest(F.datediff(utc_date(F.col("ms")), DATE), F.lit(0))
    lateness = arrivals.groupBy(TABLE, DATE).agg(
        F.count("*").alias("n_changes"),
        F.count_if(days_late > 0).alias("n_late"),
        F.max(days_late).alias("max_days_late"),
        F.max("ms").alias("last_arrival_ms"),
    )
    joined = lateness.join(
        compute_time_percentile(arrivals, [TABLE, DATE], 99), [TABLE, DATE]
    )
    return joined.select(
        *lateness.columns[:-1], F.col("ms").alias("p99_arrival_ms"), "last_arrival_ms"
    )


def compute_time_percentile(
    times: DataFrame, keys: Sequence[str], percentile: int
) -> DataFrame:
    """Compute the exact nearest-rank ``percentile`` (in percent) of ``ms`` for each group.

    To avoid sorting a group's rows, per-minute counts locate the minute, then counts within it locate the millisecond.
    """

    def find_percentile_bucket(
        counts: DataFrame, bucket_col: str, target_rank: Column
    ) -> DataFrame:
        preceding_count = F.sum("count").over(
            Window.partitionBy(*keys).orderBy(bucket_col)
        ) - F.col("count")
        buckets = counts.withColumn("needed", target_rank - 100 * preceding_count)
        return buckets.filter(F.col("needed").between(1, 100 * F.col("count"))).select(
            *keys, bucket_col, "needed"
        )

    times = times.withColumn("minute", floor_to(F.col("ms"), MINUTE_MS))
    target_rank_x100 = percentile * F.sum("count").over(Window.partitionBy(*keys))
    target_minutes = find_percentile_bucket(
        times.groupBy(*keys, "minute").count(), "minute", target_rank_x100
    )
    ms_counts = (
        times.join(prepare_join_lookup(target_minutes), [*keys, "minute"])
        .groupBy(*keys, "needed", "ms")
        .count()
    )
    return find_percentile_bucket(ms_counts, "ms", F.col("needed")).drop("needed")


def find_delivery_gaps(
    records: DataFrame, tables: Collection[str], threshold_ms: int
) -> DataFrame:
    """Find delivery gaps over ``threshold_ms`` per topic and table; ``is_open`` marks gaps that reach the log's end.

    Arrivals are grouped into time buckets as wide as the threshold. No such gap fits inside one bucket,
    so only each bucket's first and last arrival are kept and compared.
    """
    log_end = records.select(F.max(arrival_ms())).scalar()
    next_arrival = F.lead("first_ms").over(
        Window.partitionBy("topic", TABLE).orderBy("first_ms")
    )
    return (
        parse_changes(records, tables)
        .groupBy("topic", TABLE, floor_to(arrival_ms(), threshold_ms))
        .agg(
            F.min(arrival_ms()).alias("first_ms"), F.max(arrival_ms()).alias("from_ms")
        )
        .select("topic", TABLE, "from_ms", next_arrival.alias("next_ms"))
        .withColumn("to_ms", F.coalesce("next_ms", log_end))
        .withColumns(
            {
                "silent_ms": F.col("to_ms") - F.col("from_ms"),
                "is_open": F.col("next_ms").isNull(),
            }
        )
        .filter(F.col("silent_ms") > threshold_ms)
        .drop("next_ms")
    )
