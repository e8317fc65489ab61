"""Streams derived from the change feed. Run them with ``aggregate_job`` or ``append_job``, or use them on a batch."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changequay import tasks
from changequay.functions.columns import ColumnTypes, column
from changequay.functions.grouping import (
    merge_time_range_aggs,
    source_time_range_aggs,
    sum_columns,
)
from changequay.functions.times import floor_to
from changequay.model import LSN, OP, POSITION_COLUMNS, SOURCE_MS, TABLE
from changequay.operators.messages import (
    parse_changes,
    is_delete,
    parse_row_changes,
    total_value_bytes,
)
from changequay.operators.replicas import ForeignKey
from changequay.operators.versions import ROW_KEY

CHANGE_KEY = ("topic", TABLE, SOURCE_MS, LSN, "id")
WINDOW_KEY = (TABLE, "window_start_ms")
SLOT_KEY = (*ROW_KEY, "slot_ms")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row for each combination of ``keys``.

    On a stream, Spark shuffles every duplicate to the task that owns its key. Map-side deduplication
    prevents a change that is redelivered in bulk from overloading that task.
    """
    locally_deduped_df = df.mapInArrow(
        partial(tasks.first_of_each, keys=list(keys)), df.schema
    )
    return locally_deduped_df.dropDuplicates(list(keys))


def deduplicate_changes(records: DataFrame, tables: Collection[str]) -> DataFrame:
    """Return one record per source change with its ``CHANGE_KEY`` columns, no matter how late duplicates arrive.

    Changes without a log sequence number cannot be identified, so their log position is added to the key.
    """
    fallback_key = F.when(F.col(LSN).isNull(), F.concat_ws(":", *POSITION_COLUMNS))
    changes = parse_changes(records, tables, {LSN: "long", "id": "long"})
    changes = changes.select(
        *records.columns, *CHANGE_KEY[1:], fallback_key.alias("own_position")
    )
    return deduplicate_by_key(changes, [*CHANGE_KEY, "own_position"]).drop(
        "own_position"
    )


def count_by_window(
    records: DataFrame, tables: Collection[str], length: str, slide: str
) -> DataFrame:
    """Count changes, deletes and bytes per table in sliding windows of source time, keyed by ``WINDOW_KEY``."""
    metrics = {
        "n_changes": F.count("*"),
        "n_deletes": F.count_if(is_delete()),
        "n_bytes": total_value_bytes(),
    }
    return (
        parse_changes(records, tables, {OP: "string"})
        .groupBy(TABLE, F.window(F.timestamp_millis(SOURCE_MS), length, slide))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(TABLE, F.unix_millis("window.start").alias("window_start_ms"), *metrics)
    )


def aggregate_activity_slots(
    records: DataFrame, tables: Collection[str], gap_ms: int
) -> DataFrame:
    """Aggregate each row's changes into tumbling windows (slots) of ``gap_ms``, keyed by ``SLOT_KEY``.

    A slot never spans two sessions; see ``sessionize_slots``. Unlike session boundaries, slot boundaries are
    unaffected by late data, so a batch updates only its own slots, and a hot row's state is spread over many keys.
    """
    return (
        parse_row_changes(records, tables, {OP: "string"})
        .groupBy(*ROW_KEY, floor_to(F.col(SOURCE_MS), gap_ms).alias("slot_ms"))
        .agg(
            *source_time_range_aggs(),
            F.count("*").alias("n_changes"),
            F.bool_or(is_delete()).alias("has_delete"),
        )
    )


def sessionize_slots(slots: DataFrame, gap_ms: int) -> DataFrame:
    """Merge stored ``aggregate_activity_slots`` output into per-row sessions of changes at most ``gap_ms`` apart.

    A row has at most one slot per ``gap_ms`` of history, regardless of how often it changes.
    """
    slot_window = Window.partitionBy(*ROW_KEY).orderBy("slot_ms")
    return (
        slots.withColumn(
            "pause_ms", F.col("first_ms") - F.lag("last_ms").over(slot_window)
        )
        .withColumn("burst", F.count_if(F.col("pause_ms") > gap_ms).over(slot_window))
        .groupBy(*ROW_KEY, "burst")
        .agg(
            *merge_time_range_aggs(),
            *sum_columns("n_changes"),
            F.bool_or("has_delete").alias("has_delete"),
        )
        .drop("burst")
    )


def interval_join_inserts(
    records: DataFrame, foreign_key: ForeignKey, within_ms: int, n_salts: int = 4
) -> DataFrame:
    """Join each insert into ``foreign_key.target`` to child inserts that reference it up to ``within_ms`` later.

    Returns distinct ``parent_id``, ``parent_ms``, ``child_id`` and ``child_ms``; either side may arrive
    first. Besides the id, the join key includes a time slot, so rows far apart in time are never compared, and
    a salt, which spreads a parent's children across ``n_salts`` tasks. ``n_salts`` is fixed for a given checkpoint.
    """

    def get_distinct_inserts(
        table: str, keys: ColumnTypes, **columns: Column
    ) -> DataFrame:
        inserts = parse_row_changes(records, [table], {OP: "string", **keys}).filter(
            F.col(OP) == "c"
        )
        return deduplicate_by_key(
            inserts.select(*(expr.alias(name) for name, expr in columns.items())),
            list(columns),
        )

    row_id, source_ms = F.col("id"), F.col(SOURCE_MS)
    # Slots are wider than the join interval so that few parents need to be replicated into two slots.
    slot_ms = 4 * within_ms + 1
    parent_slots = F.array(
        *(
            floor_to(F.col("parent_ms") + offset_ms, slot_ms)
            for offset_ms in (0, within_ms)
        )
    )
    parents = (
        get_distinct_inserts(
            foreign_key.target, {}, parent_id=row_id, parent_ms=source_ms
        )
        .withColumn("slot", F.explode(F.array_distinct(parent_slots)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    children = (
        get_distinct_inserts(
            foreign_key.table,
            {foreign_key.column: "long"},
            parent_id=column(foreign_key.column),
            child_id=row_id,
            child_ms=source_ms,
        )
        .withColumn("slot", floor_to(F.col("child_ms"), slot_ms))
        .withColumn("salt", F.pmod(F.hash("child_id", "child_ms"), F.lit(n_salts)))
    )
    return (
        parents.join(children, ["parent_id", "slot", "salt"])
        .filter((F.col("child_ms") - F.col("parent_ms")).between(0, within_ms))
        .select("parent_id", "parent_ms", "child_id", "child_ms")
    )
