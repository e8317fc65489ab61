"""Tests for stored tables and outputs under late data, partial failures and batch replays."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from changequay.execution import session_settings
from changequay.operators.replicas import ForeignKey, Replica
from changequay.sources.filesystem import publish_once
from changequay.sources.keyed_table import KeyedTable
from changequay.streaming import derived, replication
from changequay.streaming.replay import replay_deliveries
from changequay.streaming.state import aggregate_job, append_job
from tests.helpers import (
    bag,
    make_change,
    read_csv_files,
    make_df,
    noon_ms,
    records,
    write_files,
)


def make_payment_change(row_id, lsn, stage=None, cents=None, op="u"):
    return make_change(
        "payments", {"id": row_id, "stage": stage, "cents": cents}, op, lsn=lsn
    )


FIRST_BATCH = (
    make_payment_change(1, 5, "open", 10),
    make_payment_change(2, 5, "held", 20),
    make_payment_change(3, 5, op="d"),
)
# Payment 1 is updated, payment 2 is redelivered, and a stale version of the deleted payment 3 arrives late.
SECOND_BATCH = (
    make_payment_change(1, 6, "held", 15),
    make_payment_change(2, 5, "held", 20),
    make_payment_change(3, 4, "open", 99),
)


def test_keyed_table_keeps_latest_values_after_replay_and_compaction(spark, tmp_path):
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2)], [("b", 3), (None, 3)]]
    batch_dfs = [make_df(spark, rows, "key string, n int") for rows in batches]
    table = KeyedTable(
        spark, str(tmp_path), batch_dfs[0].schema, ["key"], compact_every=2
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(batch_dfs[batch_id], batch_id)
    assert dict(table.read().collect()) == {"a": 2, "b": 3, None: 3}
    assert dict(table.read(before_batch=2).collect()) == {"a": 2, "b": 1, None: 1}


def test_replica_ignores_stale_versions_and_duplicate_deliveries(spark, tmp_path):
    replica = Replica(
        spark, str(tmp_path), "payments", {"stage": "string", "cents": "long"}
    )
    replica.load(
        make_df(spark, [(3, "old"), (4, "old"), (4, "old")], "id long, stage string")
    )
    for batch_id, changes in (
        (1, FIRST_BATCH),
        (2, SECOND_BATCH),
        (2, SECOND_BATCH),
        (3, FIRST_BATCH),
    ):
        replica.merge(records(spark, *changes), batch_id)
    assert bag(replica.read()) == bag(
        [
            (1, "held", 15, noon_ms(3)),
            (2, "held", 20, noon_ms(3)),
            (4, "old", None, None),
        ]
    )


def test_publishes_exactly_once_despite_write_and_move_failures(spark, tmp_path):
    staging = f"{tmp_path}/staging"
    target = tmp_path / "target"

    def fail_after_partial_write(folder):
        write_files(folder, {"a/1.csv": "abandoned"})
        raise OSError("the disk is full")

    with pytest.raises(OSError, match="the disk is full"):
        publish_once(spark, staging, str(target), fail_after_partial_write)
    write_files(target, {"b/2.csv/obstacle": ""})
    with pytest.raises(OSError, match="2.csv"):
        publish_once(
            spark,
            staging,
            str(target),
            lambda folder: write_files(folder, {"a/1.csv": "1", "b/2.csv": "2"}),
        )
    (target / "b/2.csv").rename(target / "b/aside")
    publish_once(spark, staging, str(target), fail_after_partial_write)
    assert read_csv_files(target) == {"a/1.csv": b"1", "b/2.csv": b"2"}


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Run a job on ``FIRST_BATCH``, simulate a crash after it writes ``SECOND_BATCH``, and restart it."""

    def run(make_job):
        streams = replay_deliveries(
            [
                records(spark, *FIRST_BATCH),
                records(spark, *SECOND_BATCH, first_offset=len(FIRST_BATCH)),
            ]
        )
        make_job(next(streams), str(tmp_path)).run()
        job = make_job(next(streams), str(tmp_path))

        def fail_after_write(batch_df, batch_id):
            job.sink(batch_df, batch_id)
            raise OSError("the power is off")

        with pytest.raises(StreamingQueryException, match="the power is off"):
            replace(job, sink=fail_after_write).run()
        assert job.run() == 1
        return job.read()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run


def test_replicas_job_is_idempotent_on_replay(run_with_a_crash):
    replicas_df = run_with_a_crash(
        lambda log_df, folder: replication.replicas_job(log_df, ["payments"], folder)
    )
    assert bag(replicas_df.selectExpr("id", "int(payload.cents)")) == bag(
        [(1, 15), (2, 20)]
    )


def test_totals_retract_previous_value_once_per_update(run_with_a_crash):
    totals_df = run_with_a_crash(
        lambda log_df, folder: replication.totals_job(
            log_df, "payments", ["stage"], "cents", folder
        )
    )
    assert bag(totals_df) == bag([("held", 2, 35)])


def test_totals_batch_contains_only_changed_rows(run_with_a_crash):
    def make_changed_rows_job(log_df, folder):
        return append_job(
            replication.totals_job(log_df, "payments", ["stage"], "cents", folder).rows,
            folder,
        )

    changed_df = run_with_a_crash(make_changed_rows_job).select(
        "before.cents", "after.cents"
    )
    assert bag(changed_df) == bag([(None, 10), (None, 20), (None, None), (10, 15)])


def test_incremental_join_is_idempotent_on_replay(spark, run_with_a_crash):
    snapshots = {
        "payments": make_df(spark, [(3, 15), (4, 20), (4, 20)], "id long, cents long"),
        "coins": make_df(spark, [(10, "dime"), (20, "score")], "id long, name string"),
    }
    foreign_key = ForeignKey("payments", "cents", "coins")
    schemas = ({"stage": "string"}, {"name": "string"})
    joined_df = run_with_a_crash(
        lambda log_df, folder: replication.join_job(
            log_df, foreign_key, *schemas, snapshots, folder
        )
    )
    expected = [
        (1, "held", 15, None, False),
        (2, "held", 20, "score", True),
        (4, None, 20, "score", True),
    ]
    assert bag(joined_df) == bag(expected)


def test_replayed_batch_is_not_counted_twice(run_with_a_crash):
    def make_count_job(log_df, folder):
        return aggregate_job(
            derived.count_by_window(log_df, ["payments"], "1 hour", "1 hour"),
            derived.WINDOW_KEY,
            folder,
        )

    assert bag(
        run_with_a_crash(make_count_job).select("window_start_ms", "n_changes")
    ) == bag([(noon_ms(3), 6)])


def test_each_change_is_emitted_once_despite_duplicates_and_replay(run_with_a_crash):
    deduplicated_df = run_with_a_crash(
        lambda log_df, folder: append_job(
            derived.deduplicate_changes(log_df, ["payments"]), folder
        )
    )
    assert bag(deduplicated_df.select("id", "__lsn")) == bag(
        [(1, 5), (2, 5), (3, 5), (1, 6), (3, 4)]
    )
