"""Tests for the run-once job across runs: checkpoint recovery, failures, retries and shared job ids."""

import os
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from changequay import (
    JobFolders,
    LandedFiles,
    LandingOptions,
    append_records,
    csv_sink,
    message_sink,
    read_landed,
    run_job,
    start_job,
    stream_log,
)
from changequay.operators import landing
from changequay.operators.encoding import encode_changes
from changequay.streaming import job
from changequay.streaming.landed_loader import loader_job
from changequay.streaming.offsets import report_skipped_offsets, with_offset_ledger
from changequay.streaming.replay import stream_in_batches
from tests.helpers import bag, make_change, read_csv_files, records, write_files

OPTIONS = LandingOptions(["parcels", "crates", "never_sent"])
MESSAGE_BATCH = (
    make_change("parcels", {"id": 1}),
    make_change("crates", {"id": 2}, op="d"),
    None,
)
EXPECTED_BATCH_ROWS = [("job1", "parcels", 1), ("job1", "crates", 2)]


class FileBackedTopic:
    """A test topic backed by a file log, with the folders of its landing job."""

    def __init__(self, spark, folder, name="main"):
        self.spark, self.log = spark, f"{folder}/log"
        self.folders = JobFolders(f"file://{folder}/base", name, "job1")

    def publish(self, *values, first_offset=0):
        records_df = records(
            self.spark, *values, topic=self.folders.topic, first_offset=first_offset
        )
        append_records(records_df.coalesce(1), self.log)

    def run(self, sink=None, files_per_batch=None, max_batches=None):
        stream_df = stream_log(
            self.spark, self.log, self.folders.topic, files_per_batch
        )
        return run_job(
            stream_df,
            self.folders.checkpoint,
            sink or csv_sink(self.folders, OPTIONS),
            max_batches,
        )

    def landed(self):
        landed_df = read_landed(
            self.spark, LandedFiles(self.folders.base), {"id": "long"}
        )
        return bag(landed_df.select("job_id", "tableName", "id"))


@pytest.fixture
def topic(spark, tmp_path):
    return FileBackedTopic(spark, tmp_path)


def failing_sink(batch, batch_id):
    raise OSError("the disk is full")


def test_output_path_uses_job_id_and_checkpoint_path_uses_topic():
    folders = JobFolders("hdfs://host/raw/", "orders", "job1")
    assert (folders.output, folders.checkpoint) == (
        "hdfs://host/raw/job1",
        "hdfs://host/raw/orders/checkpoint",
    )


@pytest.mark.parametrize("job_id", ["", " ", "..", "a/b", "orders"])
def test_rejects_job_id_that_could_overlap_output_and_checkpoint_paths(job_id):
    with pytest.raises(ValueError, match="job id"):
        JobFolders("/raw", "orders", job_id)


def test_rejects_invalid_value_column_before_starting_stream(spark, tmp_path):
    numeric_df = spark.readStream.schema("value double").parquet(str(tmp_path))
    with pytest.raises(
        ValueError, match="'value' of type binary or string, found double"
    ):
        start_job(numeric_df, f"{tmp_path}/checkpoint", failing_sink)


def test_lands_text_stream_in_single_scan(spark, topic, tmp_path):
    input_path = write_files(
        tmp_path / "lines", {"0.jsonl": "\n".join([*MESSAGE_BATCH[:2], "no json"])}
    )
    sink = csv_sink(topic.folders, OPTIONS, quarantine=True, exactly_once=True)
    query = start_job(spark.readStream.text(input_path), topic.folders.checkpoint, sink)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 3
    assert topic.landed() == bag(EXPECTED_BATCH_ROWS)
    assert bag(
        landing.read_quarantine(spark, topic.folders.quarantine).select("value")
    ) == bag([(b"no json",)])


def test_topics_sharing_job_id_write_to_same_tables(spark, tmp_path):
    north = FileBackedTopic(spark, tmp_path, "north")
    south = FileBackedTopic(spark, tmp_path, "south")
    north.publish(*MESSAGE_BATCH)
    south.publish(make_change("parcels", {"id": 3}))
    north.run()
    south.run()
    assert north.landed() == bag([*EXPECTED_BATCH_ROWS, ("job1", "parcels", 3)])
    assert sorted(path.parent.name for path in tmp_path.glob("base/*/checkpoint")) == [
        "north",
        "south",
    ]


def test_reruns_are_incremental_and_leave_existing_files_unchanged(topic, tmp_path):
    topic.publish(*MESSAGE_BATCH)
    assert topic.run() == 1
    first_run_files = read_csv_files(tmp_path / "base/job1")
    assert topic.run() == 0

    topic.publish(make_change("parcels", {"id": 3}))
    assert topic.run(csv_sink(replace(topic.folders, job_id="job2"), OPTIONS)) == 1
    assert read_csv_files(tmp_path / "base/job1") == first_run_files
    assert topic.landed() == bag([*EXPECTED_BATCH_ROWS, ("job2", "parcels", 3)])


def test_failed_batch_is_retried_on_next_run(topic):
    topic.publish(*MESSAGE_BATCH)
    topic.run()
    topic.publish(*MESSAGE_BATCH)
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        topic.run(failing_sink)
    assert topic.landed() == bag(EXPECTED_BATCH_ROWS)
    topic.run()
    assert topic.landed() == bag(EXPECTED_BATCH_ROWS * 2)


@pytest.mark.parametrize(
    ("exactly_once", "copies"), [(False, EXPECTED_BATCH_ROWS[1:]), (True, [])]
)
def test_retry_after_partial_write_duplicates_rows_unless_exactly_once(
    topic, monkeypatch, exactly_once, copies
):
    write_csv = landing.write_csv

    def write_only_crates(df, path, *args):
        if not path.endswith("crates"):
            raise OSError("the disk is full")
        write_csv(df, path, *args)

    topic.publish(*MESSAGE_BATCH)
    sink = csv_sink(topic.folders, OPTIONS, exactly_once=exactly_once)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the disk is full"
    ):
        patch.setattr(landing, "write_csv", write_only_crates)
        topic.run(sink)
    topic.run(sink)
    assert topic.landed() == bag(EXPECTED_BATCH_ROWS + copies)


def test_custom_sink_receives_tagged_messages_in_limited_batches_across_restart(topic):
    received = []
    sink = message_sink(
        lambda batch, batch_id: received.append(
            (batch_id, batch.dtypes, batch.collect())
        )
    )
    for table in "abc":
        topic.publish(make_change(table), None)
    assert topic.run(sink, files_per_batch=1, max_batches=2) == 2
    assert topic.run(sink, files_per_batch=1) == 1
    assert [entry[:2] for entry in received] == [
        (n, [("value", "string"), ("__table", "string")]) for n in range(3)
    ]
    assert bag(row for *_, rows in received for row in rows) == bag(
        (make_change(table), table) for table in "abc"
    )


def test_restart_reports_skipped_offsets(spark, topic):
    second_run = replace(topic.folders, job_id="job2")
    for folders, first_offset in ((topic.folders, 0), (second_run, 10)):
        topic.publish(*MESSAGE_BATCH, first_offset=first_offset)
        topic.run(with_offset_ledger(lambda batch, batch_id: None, folders))
    assert bag(report_skipped_offsets(spark, second_run)) == bag(
        [("main", 0, 2, 10, 7, 3)]
    )


def backdate_files(paths) -> None:
    for path in paths:
        os.utime(path, (time.time() - 30 * 86_400,) * 2)


def test_backdated_log_file_lands_on_resume(topic, tmp_path):
    topic.publish(*MESSAGE_BATCH)
    topic.run()
    existing_files = set(tmp_path.glob("log/*.parquet"))
    topic.publish(*MESSAGE_BATCH, first_offset=3)
    backdate_files(set(tmp_path.glob("log/*.parquet")) - existing_files)
    assert topic.run() == 1
    assert topic.landed() == bag(EXPECTED_BATCH_ROWS * 2)


def test_loader_ingests_backdated_and_hidden_files_once(spark, tmp_path):
    for run_no, names in enumerate([("a", "_b"), ("old", ".old")]):
        base = write_files(
            tmp_path / "base",
            {f"j/tableName=t/dt=2025-03-03/{name}.csv": "id\n1\n" for name in names},
        )
        backdate_files(tmp_path.rglob("*old.csv"))
        (
            loader := loader_job(spark, LandedFiles(base), f"{tmp_path}/loader", run_no)
        ).run()
    loaded_df = loader.read().selectExpr(
        "run_no", "substring_index(file_path, '/', -1)"
    )
    assert bag(loaded_df) == bag(
        [(0, "a.csv"), (0, "_b.csv"), (1, "old.csv"), (1, ".old.csv")]
    )


def test_multi_file_log_is_batched_in_place_and_stops_gracefully(
    spark, topic, monkeypatch
):
    queries = []
    original_start = job._start
    batch_sizes = []
    monkeypatch.setattr(
        job,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    for n in range(8):
        topic.publish(*MESSAGE_BATCH, first_offset=3 * n)
    for limit in (1, None):
        stream_df = stream_in_batches(spark, topic.log, 4)
        run_job(
            stream_df,
            topic.folders.checkpoint,
            lambda df, _: batch_sizes.append(df.count()),
            limit,
        )
    assert batch_sizes == [6] * 4
    assert [query.exception() for query in queries] == [None, None]


def test_table_round_trips_through_encoding_publishing_and_landing(spark, topic):
    source_df = spark.range(50).selectExpr(
        "id", "id / 4 AS weight", "if(id % 2 = 0, 'a,\"b', NULL) AS note"
    )
    append_records(encode_changes(source_df, "main", "parcels", source_ms=0), topic.log)
    topic.run()
    landed_df = read_landed(
        spark,
        LandedFiles(topic.folders.base),
        {"id": "long", "weight": "double", "note": "string"},
    )
    assert bag(landed_df.select(source_df.columns)) == bag(source_df)
