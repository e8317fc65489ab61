"""CDC jobs that build current and point-in-time table snapshots, change history and integrity checks.

See ``operators.versions`` for the definition and ordering of row versions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.functions.columns import ColumnTypes
from changequay.functions.times import HOUR_MS, day_start_ms
from changequay.model import OP, TABLE, TX_ID
from changequay.operators import graphs, history, replicas, undo
from changequay.operators.messages import is_delete, parse_row_changes
from changequay.operators.replicas import ForeignKey, Replica
from changequay.operators.versions import (
    ARRIVAL_MS,
    ROW_KEY,
    VERSION_ORDER,
    get_distinct_versions,
)
from changequay.plans.inputs import FIRST_DAY, LAST_DAY, Inputs
from changequay.sources.file_log import append_records, split_by_arrival
from changequay.workspace import new_folder, materialize

_EXPORTED_ACCOUNT = {
    "parent_id": "long",
    "name": "string",
    "email": "string",
    "tier": "string",
    "balance": "double",
    "active": "boolean",
}
_FAULTY_DAY_MS = day_start_ms(date(2025, 3, 19))


def merge_changes_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches of changes into an accounts replica, evolving its schema to add ``locale``."""
    inputs = Inputs(spark, data_dir)
    path = new_folder(spark, "accounts")
    Replica(spark, path, "accounts", _EXPORTED_ACCOUNT).load(inputs.export("accounts"))
    replica = Replica(
        spark, path, "accounts", {**_EXPORTED_ACCOUNT, "locale": "string"}
    )
    batches = split_by_arrival(inputs.log(), date(2025, 3, 12), date(2025, 3, 22))
    for batch_id, batch_df in enumerate(batches, start=1):
        replica.merge(batch_df, batch_id)
    return replica.read()


def undo_source_changes(
    spark: SparkSession,
    data_dir: str,
    table: str = "accounts",
    since_ms: int = _FAULTY_DAY_MS + 3 * HOUR_MS,
    before_ms: int = _FAULTY_DAY_MS + 18 * HOUR_MS,
    payload: ColumnTypes = _EXPORTED_ACCOUNT,
    log: str | None = None,
) -> DataFrame:
    """Publish compensating records that revert a time range, preserving later edits, and return all affected rows."""
    inputs = Inputs(spark, data_dir)
    reverted_df = undo.revert_period(
        inputs.records(), table, payload, inputs.export(table), since_ms, before_ms
    )
    reverted_df = materialize(reverted_df, "undone")
    append_records(
        undo.build_compensating_records(reverted_df, "cdc_undo", table),
        log or new_folder(spark, "log"),
    )
    return reverted_df.drop(*VERSION_ORDER)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 24)
) -> DataFrame:
    """Reconstruct shipments as of the start of a UTC day from the table export and the changes before that day."""
    inputs = Inputs(spark, data_dir)
    payload = {
        "account_id": "long",
        "status": "string",
        "weight": "double",
        "depot": "string",
        "postcode": "string",
    }
    states = replicas.get_latest_row_states(
        inputs.records(),
        ["shipments"],
        payload,
        inputs.exports("shipments"),
        day_start_ms(day),
    )
    return replicas.get_active_rows(states, list(payload))


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table of accounts that tracks tier, active status and parent."""
    tracked_columns = {"tier": "string", "active": "boolean", "parent_id": "long"}
    account_versions = get_distinct_versions(
        Inputs(spark, data_dir).records(), ["accounts"], tracked_columns
    )
    return materialize(
        history.build_scd2_periods(account_versions, list(tracked_columns)).drop(TABLE),
        "account-history",
    )


def daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each row's changes into one net insert, update or delete per day, for daily incremental loads."""
    inputs = Inputs(spark, data_dir)
    return history.compute_daily_net_changes(
        get_distinct_versions(inputs.records(), inputs.registered())
    )


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail of old and new account values from a feed that has only after images."""
    audited_columns = {
        "active": "boolean",
        "balance": "double",
        "email": "string",
        "name": "string",
        "parent_id": "long",
        "tier": "string",
    }
    account_versions = get_distinct_versions(
        Inputs(spark, data_dir).records(), ["accounts"], audited_columns
    )
    return history.get_column_changes(account_versions, list(audited_columns)).drop(
        TABLE
    )


def complete_row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the values the source omits from shipment versions: unchanged notes and before images of deletes."""
    inputs = Inputs(spark, data_dir)
    payload = {"account_id": "long", "status": "string", "note": "string"}
    shipment_versions = get_distinct_versions(inputs.records(), ["shipments"], payload)
    return history.fill_row_images(
        shipment_versions, inputs.exports("shipments"), list(payload), elided=["note"]
    ).drop(TABLE)


def join_as_of_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new payment to its account's tier and balance as of the time of the insert."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records()
    account_columns = {"tier": "string", "balance": "double"}
    payment_versions = get_distinct_versions(
        records, ["payments"], {"account_id": "long", "amount_cents": "long"}
    )
    payment_inserts = payment_versions.filter(F.col(OP) == "c").drop(OP, ARRIVAL_MS)
    account_versions = get_distinct_versions(records, ["accounts"], account_columns)
    return history.join_as_of(
        payment_inserts,
        "account_id",
        account_versions,
        inputs.export("accounts"),
        list(account_columns),
    ).drop(TABLE)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active shipments and payments that reference a deleted or missing row after all changes are applied."""
    inputs = Inputs(spark, data_dir)
    foreign_keys = [
        ForeignKey("shipments", "account_id", "accounts"),
        ForeignKey("payments", "account_id", "accounts"),
        ForeignKey("payments", "shipment_id", "shipments"),
    ]
    tables = ["accounts", "shipments", "payments"]
    payload = {key.column: "long" for key in foreign_keys}
    states = replicas.get_latest_row_states(
        inputs.records(), tables, payload, inputs.exports("accounts", "shipments")
    )
    return replicas.find_foreign_key_violations(states, foreign_keys)


def daily_live_rows(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return end-of-day row counts for accounts and shipments, for reconciliation against the source."""
    inputs = Inputs(spark, data_dir)
    return replicas.count_active_rows_by_day(
        inputs.records(), inputs.exports("accounts", "shipments"), first, last
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row versions that arrived after a newer version and would corrupt a replica if applied in arrival order."""
    inputs = Inputs(spark, data_dir)
    return history.find_out_of_order_versions(
        get_distinct_versions(inputs.records(), inputs.registered())
    )


def change_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account and shipment versions whose operation sequence implies that an earlier change was lost."""
    inputs = Inputs(spark, data_dir)
    exports = inputs.exports("accounts", "shipments")
    return history.find_sequence_violations(
        get_distinct_versions(inputs.records(), list(exports)), exports
    )


def cascade_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-deleted descendants of deleted accounts, with the nearest deleted ancestor and its distance."""
    inputs = Inputs(spark, data_dir)
    states = replicas.get_latest_row_states(
        inputs.records(),
        ["accounts"],
        {"parent_id": "long"},
        inputs.exports("accounts"),
    )
    descendants = graphs.find_nearest_marked_ancestors(
        states.select("id", "parent_id", is_delete().alias("is_marked"))
    )
    return descendants.select(
        "id", F.col("ancestor_id").alias("deleted_id"), F.col("depth").cast("int")
    )


def independent_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source transactions into connected components that share no rows and can be replayed in parallel."""
    inputs = Inputs(spark, data_dir)
    changes = parse_row_changes(
        inputs.records(), inputs.registered(), {TX_ID: "long"}
    ).filter(F.col(TX_ID).isNotNull())
    transaction_key = F.struct("topic", F.col(TX_ID).alias("tx_id"))
    groups = graphs.group_by_shared_items(
        changes.select(transaction_key.alias("node"), F.struct(*ROW_KEY).alias("item"))
    )
    return groups.select("node.*", "least_node.*", "group_size").toDF(
        "topic", "tx_id", "group_topic", "group_tx_id", "group_size"
    )
