"""Streaming replication jobs: table replicas, incremental aggregates and joins, and per-table change logs.

Each job takes a stream of records and a folder for its checkpoint and output.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from changequay import tasks
from changequay.execution import empty_dataframe, union_all
from changequay.functions.columns import ColumnTypes, column, struct_of
from changequay.functions.grouping import sum_columns
from changequay.functions.json_values import top_level_values
from changequay.model import OP, POSITION_COLUMNS, TABLE
from changequay.operators.joins import Lookup
from changequay.operators.messages import is_delete, message_text
from changequay.operators.replicas import ForeignKey
from changequay.operators.routing import route_records
from changequay.operators.schemas import is_payload
from changequay.operators.versions import (
    ROW_KEY,
    LOG_POSITION,
    VERSION_ORDER,
    Exports,
    get_latest_versions,
    latest_first_sort_key,
    parse_raw_versions,
    union_exports,
)
from changequay.sources.csv_folders import rebalance_for_write
from changequay.sources.filesystem import mark_ready, list_ready_folders
from changequay.sources.keyed_table import KeyedTable
from changequay.sources.parquet_folders import append_parquet, read_parquet
from changequay.streaming.job import StreamJob
from changequay.streaming.sinks import exactly_once_sink
from changequay.workspace import checkpoint

_IDS_PER_STATE_BITS = 6


def replicas_job(records: DataFrame, tables: Collection[str], folder: str) -> StreamJob:
    """Maintain the latest version of every row in ``tables``, partitioned by table.

    The full message is stored to allow schema evolution. Deletes are stored too, so that a
    late-arriving older version cannot restore a deleted row. Reading the job's output returns
    the non-deleted rows, with ``payload`` as a map of variants.
    """
    versions = parse_raw_versions(records, tables, keep_message=True)
    replicas = KeyedTable(
        records.sparkSession,
        f"{folder}/rows",
        versions.schema,
        ROW_KEY,
        latest_first_sort_key(),
        [TABLE],
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replicas.upsert(get_latest_versions(batch), batch_id)

    def read() -> DataFrame:
        payload = F.map_filter(
            top_level_values(records.sparkSession, message_text()),
            lambda key, _: is_payload(key),
        )
        return (
            replicas.read()
            .where(~is_delete())
            .select(*ROW_KEY, OP, *VERSION_ORDER, payload.alias("payload"))
        )

    return StreamJob(versions, f"{folder}/checkpoint", upsert, read)


def track_before_after_images(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit ``before`` and ``after`` images of ``columns`` for each row that a batch changes.

    The input is a stream from ``parse_raw_versions``. The latest version of every row is kept in Spark's
    state store, in buckets of up to 64 consecutive ids, so a batch's cost is proportional to its size.
    Versions of hot keys are partially deduplicated before the shuffle.
    """

    def to_sortable_hex(number: Column) -> Column:
        return F.lpad(F.hex(number.cast("long").bitwiseXOR(-(2**63))), 16, "0")

    topic, partition, offset = (F.col(LOG_POSITION)[name] for name in POSITION_COLUMNS)
    descending_keys = (to_sortable_hex(F.bitwise_not(name)) for name in VERSION_ORDER)
    rank = F.concat_ws(
        "\x00",
        *descending_keys,
        topic,
        to_sortable_hex(partition),
        to_sortable_hex(offset),
    )
    bucket = F.shiftright("id", _IDS_PER_STATE_BITS).alias("entry")
    ranked = versions.select(
        *ROW_KEY, bucket, rank.alias("rank"), F.to_json(struct_of(columns)).alias("row")
    )
    images = (
        ranked.mapInArrow(
            partial(tasks.first_of_each, keys=list(ROW_KEY), order="rank"),
            ranked.schema,
        )
        .groupBy(TABLE, "entry")
        .applyInPandasWithState(
            tasks.replace_rows,
            "before string, after string",
            "rows string",
            "append",
            "NoTimeout",
        )
    )
    schema = versions.select(*map(column, columns)).schema
    return images.select(
        *(F.from_json(name, schema).alias(name) for name in images.columns)
    )


def totals_job(
    records: DataFrame,
    table: str,
    group_cols: Sequence[str],
    amount_col: str,
    folder: str,
) -> StreamJob:
    """Maintain ``n_rows`` and the ``total`` of an integer column over a table's non-deleted rows.

    Rows are grouped by the string columns ``group_cols``. Each batch retracts the previous values of
    its rows and adds the new ones. It starts from the totals stored by earlier batches, so replays
    are idempotent.
    """

    def build_delta(version: Column, sign: int) -> Column:
        group = F.struct(*(version[name].alias(name) for name in group_cols)).alias(
            "group"
        )
        measures = F.lit(sign).cast("long").alias("n_rows"), (
            sign * version[amount_col]
        ).alias("total")
        return F.when(
            version.isNotNull() & ~is_delete(version[OP]), F.struct(group, *measures)
        )

    spark = records.sparkSession
    versions = parse_raw_versions(
        records, [table], {**dict.fromkeys(group_cols, "string"), amount_col: "long"}
    )
    totals_schema = StructType().add(
        "group", versions.select(*map(column, group_cols)).schema
    )
    totals = KeyedTable(
        spark,
        f"{folder}/totals",
        totals_schema.add("n_rows", "long").add("total", "long"),
        ["group"],
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        delta_pair = F.array(
            build_delta(F.col("before"), -1), build_delta(F.col("after"), 1)
        )
        deltas = batch.select(
            F.inline(F.array_compact(delta_pair)), F.lit(True).alias("is_step")
        )
        updated = (
            union_all([deltas, totals.read(before_batch=batch_id)])
            .groupBy("group")
            .agg(
                *sum_columns("n_rows", "total"),
                F.bool_or("is_step").alias("has_changed"),
            )
        )
        totals.upsert(updated.where("has_changed").drop("has_changed"), batch_id)

    def read() -> DataFrame:
        return (
            totals.read()
            .where(F.col("n_rows") > 0)
            .select("group.*", "n_rows", "total")
        )

    return StreamJob(
        track_before_after_images(versions, [OP, *group_cols, amount_col]),
        f"{folder}/checkpoint",
        apply_batch,
        read,
    )


def join_job(
    records: DataFrame,
    fk: ForeignKey,
    child_cols: ColumnTypes,
    parent_cols: ColumnTypes,
    exports: Exports,
    folder: str,
) -> StreamJob:
    """Maintain a materialized view of the non-deleted rows of ``fk.table``, left-joined to their parent rows.

    The view includes ``child_cols``, ``parent_cols`` and ``is_joined``. Both tables are bootstrapped from
    ``exports``. A batch updates the view only for rows that changed or whose parent changed. It scans
    the stored rows to find them, and shuffles only the affected rows.
    """
    spark = records.sparkSession
    versions = parse_raw_versions(
        records, [fk.table, fk.target], {fk.column: "long", **child_cols, **parent_cols}
    )
    replicas = KeyedTable(
        spark,
        f"{folder}/rows",
        versions.schema,
        ROW_KEY,
        latest_first_sort_key(),
        [TABLE],
    )
    is_child = F.col(TABLE) == fk.table
    is_parent = F.col(TABLE) == fk.target

    def build_view_rows(children: DataFrame, parents: DataFrame) -> DataFrame:
        live_parents = parents.where(~is_delete()).withColumn("is_joined", F.lit(True))
        live_parents = live_parents.select(
            F.col("id").alias(fk.column), *map(column, parent_cols), "is_joined"
        )
        children = children.select(
            "id",
            *map(column, [*child_cols, fk.column]),
            (~is_delete()).alias("is_live"),
        )
        return (
            Lookup.of(live_parents)
            .join_to(children, fk.column, "left")
            .fillna(False, "is_joined")
        )

    def read_latest(table_filter: Column, ids: DataFrame) -> DataFrame:
        id_lookup = Lookup.of(ids.toDF("id").distinct())
        return get_latest_versions(
            id_lookup.join_to(replicas.history().where(table_filter), "id", "semi")
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        changes = checkpoint(get_latest_versions(batch))
        replicas.upsert(changes, batch_id)
        changed_parents = Lookup.of(
            changes.where(is_parent).select(F.col("id").alias(fk.column))
        )
        affected = changed_parents.join_to(
            replicas.history().where(is_child), fk.column, "semi"
        )
        children = checkpoint(
            read_latest(
                is_child,
                affected.select("id").union(changes.where(is_child).select("id")),
            )
        )
        view.upsert(
            build_view_rows(
                children, read_latest(is_parent, children.select(column(fk.column)))
            ),
            batch_id,
        )

    flags = [StructField(name, BooleanType()) for name in ("is_joined", "is_live")]
    view_schema = StructType(
        [
            *versions.select(
                "id", *map(column, [*child_cols, fk.column, *parent_cols])
            ).schema,
            *flags,
        ]
    )
    view = KeyedTable(spark, f"{folder}/view", view_schema, ["id"])
    if "exports" not in list_ready_folders(spark, folder):
        apply_batch(union_exports(empty_dataframe(spark, versions.schema), exports), -1)
        mark_ready(spark, f"{folder}/exports")
    return StreamJob(
        versions,
        f"{folder}/checkpoint",
        apply_batch,
        lambda: view.read().where("is_live").drop("is_live"),
    )


def split_job(
    records: DataFrame, tables: Collection[str], folder: str, prefix: str = "table_"
) -> StreamJob:
    """Route each table's records, including tombstones, to a separate file log exactly once.

    Logs are written to ``<folder>/logs/target_topic=<prefix><table>`` and read back as one table.
    """
    routed = (
        route_records(records, tables)
        .withColumn("target_topic", F.concat(F.lit(prefix), TABLE))
        .drop(TABLE)
    )

    def write_batch(batch: DataFrame, path: str) -> None:
        append_parquet(
            rebalance_for_write(batch, ["target_topic"]), path, ["target_topic"]
        )

    logs_path = f"{folder}/logs"
    checkpoint_path = f"{folder}/checkpoint"
    read = partial(read_parquet, records.sparkSession, logs_path, routed.schema)
    return StreamJob(
        routed,
        checkpoint_path,
        exactly_once_sink(write_batch, logs_path, checkpoint_path),
        read,
    )
