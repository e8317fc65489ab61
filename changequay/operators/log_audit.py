"""Audit and maintenance operations on the Kafka record log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changequay.execution import union_all
from changequay.functions.grouping import keep_min_by_key, sum_columns
from changequay.functions.text import decode_utf8
from changequay.functions.times import DAY_MS, floor_to
from changequay.model import OP, POSITION_COLUMNS, SOURCE_MS, TABLE_KEY
from changequay.operators.messages import (
    arrival_ms,
    is_delete,
    is_epoch_ms,
    total_value_bytes,
    with_json_fields,
)
from changequay.operators.sequences import (
    count_before,
    first_after,
    last_before,
    with_running_aggregates,
)
from changequay.workspace import checkpoint, prepare_join_lookup

PARTITION_KEY = ("topic", "kafka_partition")
_PARTITION_RECORD_KEY = (*PARTITION_KEY, "kafka_key")


def find_offset_gaps(records: DataFrame, range_size: int = 1 << 16) -> DataFrame:
    """Find missing offset ranges in each partition, with the arrival times of the records on either side.

    The log is read once and split at multiples of ``range_size`` to spread large partitions across tasks.
    A second step only has to compare the first record of each range with the last of the previous range.
    """
    current_record = F.struct("kafka_offset", "arrival_ms")
    range_window = Window.partitionBy(*PARTITION_KEY, "range").orderBy("kafka_offset")
    last_in_range = F.last(current_record).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prev_offset = F.col("before.kafka_offset")
    offset = F.col("kafka_offset")
    gap_candidates = checkpoint(
        records.select(
            *POSITION_COLUMNS,
            arrival_ms().alias("arrival_ms"),
            floor_to(offset, range_size).alias("range"),
        )
        .withColumns(
            {"before": F.lag(current_record).over(range_window), "last": last_in_range}
        )
        .filter(F.col("before").isNull() | (offset - prev_offset > 1))
    )
    last_in_prev_range = F.lag("last").over(
        Window.partitionBy(*PARTITION_KEY).orderBy("range")
    )
    return (
        gap_candidates.filter(F.col("before").isNull())
        .withColumn("before", last_in_prev_range)
        .union(gap_candidates.filter(F.col("before").isNotNull()))
        .filter(offset - prev_offset > 1)
        .select(
            *PARTITION_KEY,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("n_missing"),
            F.col("before.arrival_ms").alias("before_ms"),
            F.col("arrival_ms").alias("after_ms"),
        )
    )


def with_rank_in_key(records: DataFrame) -> DataFrame:
    """Add ``seq``, each stored record's rank by offset within its partition and key; null if the key is null."""
    has_key = F.col("kafka_key").isNotNull()
    ranked = with_running_aggregates(
        records.filter(has_key),
        _PARTITION_RECORD_KEY,
        ["kafka_offset"],
        seq=count_before(),
    )
    return union_all(
        [ranked.withColumn("seq", F.col("seq") + 1), records.filter(~has_key)]
    )


def find_unpaired_deletes(records: DataFrame) -> DataFrame:
    """Find, per key, tombstones with no preceding delete event and delete events with no following tombstone.

    Consecutive deletes and tombstones all count as paired, so redelivered records are not reported.
    """
    keyed = records.filter(F.col("kafka_key").isNotNull())
    is_change = F.col(TABLE_KEY).isNotNull() & is_epoch_ms(F.col(SOURCE_MS))
    record_type = F.when(F.col("value").isNull(), "tombstone").when(
        is_change & is_delete(), "delete"
    )
    classified = with_json_fields(
        keyed, {TABLE_KEY: "string", SOURCE_MS: "long", OP: "string"}
    )
    classified = checkpoint(
        classified.select(*POSITION_COLUMNS, "kafka_key", record_type.alias("kind"))
    )

    is_removal = F.col("kind").isNotNull()
    adjacent_flags = {
        "after_removal": last_before(is_removal),
        "before_removal": first_after(is_removal),
    }
    missing_delete = (F.col("kind") == "tombstone") & ~F.col(
        "after_removal"
    ).eqNullSafe(True)
    missing_tombstone = (F.col("kind") == "delete") & ~F.col(
        "before_removal"
    ).eqNullSafe(True)
    violation = F.when(missing_delete, "missing_delete").when(
        missing_tombstone, "missing_tombstone"
    )
    return (
        with_running_aggregates(
            classified, _PARTITION_RECORD_KEY, ["kafka_offset"], **adjacent_flags
        )
        .filter(violation.isNotNull())
        .select(
            *POSITION_COLUMNS,
            decode_utf8(F.col("kafka_key")).alias("key_text"),
            violation.alias("fault"),
        )
    )


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute each partition's size, its record count relative to the topic mean, and its most frequent key."""
    key = F.col("kafka_key")
    n_records = F.col("n_records")
    top_key = F.min(
        F.when(key.isNotNull(), F.struct((-n_records).alias("rank"), key, n_records))
    )
    return (
        records.groupBy(*_PARTITION_RECORD_KEY)
        .agg(F.count("*").alias("n_records"), total_value_bytes().alias("n_bytes"))
        .groupBy(*PARTITION_KEY)
        .agg(
            *sum_columns("n_records", "n_bytes"),
            F.count(key).alias("n_keys"),
            top_key.alias("top"),
        )
        .withColumns(
            {
                "load_ratio": n_records
                / F.avg(n_records).over(Window.partitionBy("topic")),
                "top_key": decode_utf8(F.col("top.kafka_key")),
                "top_key_records": F.zeroifnull("top.n_records"),
            }
        )
        .drop("top")
    )


def compact_by_key(records: DataFrame) -> DataFrame:
    """Keep the latest record per partition and key, plus all records with a null key, then drop tombstones."""
    has_key = F.col("kafka_key").isNotNull()
    latest = keep_min_by_key(
        records.filter(has_key), _PARTITION_RECORD_KEY, F.bitwise_not("kafka_offset")
    )
    return (
        records.filter(~has_key).unionByName(latest).filter(F.col("value").isNotNull())
    )


def compute_backlog_by_run(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the backlog at the start of each successful run. Unconsumed records get a null ``started_at``.

    ``runs`` has ``topic``, ``started_at``, ``job_id`` and ``outcome``. A run consumes the records that
    arrived between the previous successful run's start and its own. Each interval is exploded into daily
    buckets, so the range join only compares a record with intervals that overlap its arrival day.
    """
    run_key = ["topic", "started_at"]
    successful_runs = (
        runs.filter(F.col("outcome") == "ok").select(*run_key, "job_id").distinct()
    )
    log_start = F.lit(records.select(F.min(arrival_ms())).first()[0]).cast("long")
    until_ms = F.unix_millis("started_at")
    prev_started_at = F.lag("started_at").over(
        Window.partitionBy("topic").orderBy("started_at")
    )
    since_ms = F.least(F.coalesce(F.unix_millis("since"), log_start), until_ms)
    days = F.sequence(
        floor_to(since_ms, DAY_MS), floor_to(until_ms, DAY_MS), F.lit(DAY_MS)
    )
    intervals = successful_runs.withColumn("since", prev_started_at).select(
        F.col("topic").alias("run_topic"),
        F.explode(days).alias("day"),
        "since",
        "started_at",
    )

    arrival_ts = F.col("kafka_ts")
    join_condition = (
        (F.col("topic") == F.col("run_topic"))
        & (floor_to(arrival_ms(), DAY_MS) == F.col("day"))
        & (F.col("since").isNull() | (F.col("since") <= arrival_ts))
        & (arrival_ts < F.col("started_at"))
    )
    backlogs = (
        records.select("topic", "kafka_ts", F.octet_length("value").alias("n_bytes"))
        .join(prepare_join_lookup(intervals), join_condition, "left")
        .groupBy(*run_key)
        .agg(
            F.count("*").alias("n_records"),
            *sum_columns("n_bytes"),
            F.max(until_ms - arrival_ms()).alias("wait_ms"),
        )
    )
    return (
        backlogs.unionByName(successful_runs, allowMissingColumns=True)
        .groupBy(*run_key)
        .agg(
            F.min("job_id").alias("job_id"),
            *sum_columns("n_records", "n_bytes"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
    )
