"""Tests for replay, undo and repair jobs against plain Python reference results. File corruption is synthetic."""

import json
import shutil
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from changequay import land_batch, read_log
from changequay.operators.landed_repair import QUARANTINE, repair_landed_files
from changequay.operators.replicas import get_active_rows, get_latest_row_states
from changequay.operators.routing import (
    extract_payload_shapes,
    predict_tables,
    train_table_classifier,
)
from changequay.plans import (
    cli,
    landed_files,
    landing,
    recovery,
    replicas,
    sql,
    streams,
)
from changequay.plans.inputs import Inputs
from changequay.plans.runs import build_landing_options
from changequay.sources.line_files import write_lines
from changequay.workspace import new_folder
from tests.helpers import (
    assert_matches_sql,
    bag,
    make_change,
    read_csv_files,
    make_df,
    ms_to_datetime,
    noon_ms,
    records,
    sql_rows,
)

ACCOUNT_COLUMNS_TEMPLATE = "parent_id, {name}, {email}, tier, balance, active"


def test_each_run_derives_dates_from_its_session_time_zone(spark, odd_tables):
    time_zones = {
        "job1": "America/Los_Angeles",
        "job2": "Asia/Kolkata",
        "job3": "Europe/Berlin",
    }
    run_number_sql = (
        "1 + (kafka_ts >= '2025-03-12')::INT + (kafka_ts >= '2025-03-22')::INT"
    )
    timestamps_by_partition = defaultdict(list)
    changes = sql_rows(
        odd_tables,
        f"SELECT 'job' || ({run_number_sql}), tableName, __source_ts_ms FROM registered_changes",
    )
    for job_id, table, ms in changes:
        timestamps_by_partition[
            job_id,
            table,
            ms_to_datetime(ms).astimezone(ZoneInfo(time_zones[job_id])).date(),
        ].append(ms)
    n_shifted = {
        key: sum(ms_to_datetime(ms).date() != key[2] for ms in timestamps)
        for key, timestamps in timestamps_by_partition.items()
    }
    expected = [
        (*key, len(timestamps), n_shifted[key], min(timestamps), max(timestamps))
        for key, timestamps in timestamps_by_partition.items()
    ]
    assert bag(landing.land_under_session_zones(spark, odd_tables)) == bag(expected)
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"


def test_cli_sink_receives_job_settings(spark, odd_tables):
    message_lengths = sql_rows(
        odd_tables, "SELECT topic, tableName, length(text) FROM keyed_records"
    )
    expected = []
    for topic in {row[0] for row in message_lengths}:
        for table in Inputs(spark, odd_tables).registered():
            lengths = [
                n_chars for *key, n_chars in message_lengths if key == [topic, table]
            ]
            job_settings = f"job_{topic}", f"job_{topic}", f"{topic}/checkpoint"
            expected.append((topic, table, *job_settings, len(lengths), sum(lengths)))
    assert bag(landing.sink_with_job_settings(spark, odd_tables)) == bag(expected)


def test_incremental_view_matches_join_of_final_tables(spark, odd_tables):
    def get_final_state(table: str, snapshot_columns: str, change_columns: str) -> dict:
        rows = {
            row[0]: row[1:]
            for row in sql_rows(
                odd_tables, f"SELECT id, {snapshot_columns} FROM {table[:-1]}_extract"
            )
        }
        for row in sql_rows(
            odd_tables,
            f"SELECT id, is_delete, {change_columns} FROM last_versions WHERE tableName = '{table}'",
        ):
            rows[row[0]] = None if row[1] else row[2:]
        return {row_id: row for row_id, row in rows.items() if row}

    accounts = get_final_state(
        "accounts", "name, tier, balance", "message ->> 'name', tier, balance"
    )
    shipments = get_final_state(
        "shipments", "status, account_id", "message ->> 'status', account_id"
    )
    expected = [
        (shipment_id, *row, row[1] in accounts, *accounts.get(row[1], [None] * 3))
        for shipment_id, row in shipments.items()
    ]
    assert bag(streams.stream_maintained_join(spark, odd_tables)) == bag(expected)


@pytest.mark.parametrize(
    ("since", "before"),
    [(noon_ms(13), noon_ms(14)), (0, noon_ms(13) + 1), (noon_ms(20), noon_ms(30))],
)
def test_undo_matches_three_way_merge_and_emits_compensating_changes(
    spark, odd_tables, tmp_path, since, before
):
    snapshot_rows = sql_rows(
        odd_tables,
        f"SELECT id, {ACCOUNT_COLUMNS_TEMPLATE.format(name='name', email='email')} FROM account_extract",
    )
    timelines = defaultdict(
        list, {row[0]: [(-(2**62), row[1:])] for row in snapshot_rows}
    )
    change_columns = ACCOUNT_COLUMNS_TEMPLATE.format(
        name="message ->> 'name'", email="message ->> 'email'"
    )
    ordered_versions_sql = (
        "FROM versions WHERE tableName = 'accounts' ORDER BY __source_ts_ms, __lsn"
    )
    for row in sql_rows(
        odd_tables,
        f"SELECT id, __source_ts_ms, is_delete, {change_columns} {ordered_versions_sql}",
    ):
        timelines[row[0]].append((row[1], None if row[2] else row[3:]))

    expected = []
    for row_id, timeline in timelines.items():
        if any(since <= ms < before for ms, _ in timeline):
            states = [
                [None, *(row for ms, row in timeline if ms < cutoff)][-1]
                for cutoff in (since, before, 2**62)
            ]
            merge_inputs = list(zip(*states)) if all(states) else [states]
            merged = tuple(
                old if current == new else current for old, new, current in merge_inputs
            )
            result = merged if all(states) else merged[0]
            op = (
                None
                if result == states[2]
                else "c" if not states[2] else "u" if result else "d"
            )
            expected.append(
                (
                    row_id,
                    op,
                    any(len(set(versions)) == 3 for versions in merge_inputs),
                    result,
                )
            )

    reverted_df = replicas.undo_source_changes(
        spark, odd_tables, "accounts", since, before, log=f"{tmp_path}/log"
    )
    assert bag(reverted_df) == bag(
        (*row[:3], *(row[3] or [None] * 6)) for row in expected
    )
    inputs = Inputs(spark, odd_tables)
    payload_types = {
        name: dtype.replace("bigint", "long") for name, dtype in reverted_df.dtypes[3:]
    }
    combined_log_df = inputs.log().union(read_log(spark, f"{tmp_path}/log"))
    active_df = get_active_rows(
        get_latest_row_states(
            combined_log_df, ["accounts"], payload_types, inputs.exports("accounts")
        ),
        list(payload_types),
    )
    actual_by_id = {row.id: row[1:-1] for row in active_df.collect()}
    assert [actual_by_id.get(row[0]) for row in expected] == [
        row[3] for row in expected
    ]


def test_replay_emits_typed_events_ordered_per_key(spark, odd_tables):
    declared = Inputs(spark, odd_tables).declared()
    doubles = {"1.5": 1.5, "-0.0": 0.0, "0": 0.0, "1e3": 1000.0}
    booleans = {"true": True, "false": False}
    columns = "tableName, map_keys(texts), map_values(texts), map_values(longs), longs['__source_ts_ms'] AS ms"
    expected = defaultdict(list)
    ordered_rows_sql = (
        "FROM landed_rows WHERE ms IS NOT NULL ORDER BY ms, file_path, line_no"
    )
    for table, *fields, _ in sql_rows(
        odd_tables, f"SELECT {columns} {ordered_rows_sql}"
    ):
        column_types = {
            "id": "long",
            "__source_ts_ms": "long",
            **(declared[table].columns if table in declared else {}),
        }
        event = {"__table": table}
        for name, text, number in zip(*fields):
            values_by_type = {
                "long": number,
                "double": doubles.get(text),
                "boolean": booleans.get(text),
            }
            event[name] = values_by_type.get(column_types.get(name), text)
        expected[None if event.get("id") is None else f"{table}:{event['id']}"].append(
            event
        )

    actual = landed_files.replay_landed_as_feed(spark, odd_tables).collect()
    assert Counter(row.key_text for row in actual) == {
        key: len(events) for key, events in expected.items()
    }
    for row in actual:
        event = json.loads(row.value)
        assert (
            event == expected[row.key_text][row.seq - 1]
            if row.key_text
            else event in expected[None] and row.seq is None
        )
        type_counts = Counter(map(type, event.values()))
        assert row[3:6] == (event["__table"], event["__op"], event["__source_ts_ms"])
        assert row[6:] == (len(event), type_counts[type(None)], type_counts[str])


def test_repair_quarantines_invalid_lines_relands_changes_and_preserves_other_data(
    spark, tmp_path
):
    notes = ["two\nlines", 'a "b", c\\', " x "]
    payloads = (
        {"id": row_id, "note": note}
        for row_id, note in zip([1, 2, 2, 3, "4", 5], notes * 2)
    )
    log_df = records(spark, *(make_change("t", payload, ms=5) for payload in payloads))
    header = "__op,__source_ts_ms,id\n"
    partition_dir = "night/tableName=t/dt=1970-01-01"
    unaffected_files = {
        f"{partition_dir}/sound.csv": f"{header} c ,5,5\n",
        f"{partition_dir}/no_header.csv": "\nc,5,1\n",
        "night/tableName=other/dt=1970-01-01/a.csv": f"{header}x\n",
        f"night/_temporary/{partition_dir}/a.csv": f"{header}c,5,1\n",
    }
    corrupt_files = {
        f"{partition_dir}/_a.csv": f"{header}c,5,2\n\nc,5,3\nc,5\n",
        "night/tableName=t/dt=none/a.csv": f"{header}c,5,1\n",
    }
    files = (unaffected_files | corrupt_files).items()
    lines = [
        (path, *line)
        for path, text in files
        for line in enumerate(text.splitlines(), 1)
        if line != (1, "")
    ]
    archive_df = make_df(
        spark, lines, "file_path string, line_no long, line_text string"
    )
    write_lines(archive_df, base_uri := new_folder(spark, "damaged"))
    base = base_uri.removeprefix("file:")
    day = ms_to_datetime(5).date()

    expected_counts = [
        ("night", "t", day, 4, 2, 2),
        ("night", "t", None, 1, 1, 0),
        ("repair", "t", day, 0, 0, 4),
    ]
    assert bag(repair_landed_files(log_df, base_uri, ["t"])) == bag(expected_counts)
    repaired_files = read_csv_files(base)
    assert {
        path: repaired_files[path].decode() for path in unaffected_files
    } == unaffected_files
    assert repaired_files[f"{partition_dir}/_a.csv"].decode() == f"{header}\nc,5,3\n"
    quarantined_df = spark.read.parquet(f"{base_uri}/{QUARANTINE}").select(
        "line_no", "line_text"
    )
    assert bag(quarantined_df) == bag([(2, "c,5,2"), (5, "c,5"), (2, "c,5,1")])
    assert {
        row.n_quarantined
        for row in repair_landed_files(log_df, base_uri, ["t"]).collect()
    } == {0}
    assert read_csv_files(base) == repaired_files

    registry_df = make_df(spark, [("t",)], "table_name string")
    tables = {
        "change_log": log_df,
        "recent_landed_lines": archive_df,
        "table_registry": registry_df,
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert bag(landed_files.repair_landing_from_log(spark, str(tmp_path))) == bag(
        expected_counts
    )


def test_verification_detects_duplicate_and_missing_files_in_existing_directory(
    spark, odd_tables, tmp_path
):
    inputs = Inputs(spark, odd_tables)
    land_batch(
        inputs.log(),
        f"{tmp_path}/base/job1",
        build_landing_options(inputs.registered()),
    )
    duplicated_file, missing_file = (
        next(tmp_path.glob(f"base/job1/tableName=payments/dt=2025-03-{day}/*.csv"))
        for day in (13, 14)
    )
    n_surplus, n_missing = (
        len(path.read_text().splitlines()) - 1
        for path in (duplicated_file, missing_file)
    )
    shutil.copy(duplicated_file, duplicated_file.with_name("again.csv"))
    missing_file.unlink()
    cli.main(
        [
            "verify_landing_against_log",
            odd_tables,
            f"{tmp_path}/report",
            "--base",
            f"{tmp_path}/base",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert report_df.groupBy().sum("n_surplus", "n_missing").first() == (
        n_surplus,
        n_missing,
    )


def test_maintenance_jobs_accept_existing_directory_without_modifying_its_files(
    spark, odd_tables, tmp_path
):
    write_lines(
        Inputs(spark, odd_tables).table("landed_lines"), base := f"{tmp_path}/base"
    )
    before = read_csv_files(base)
    purged_df = landed_files.purge_deleted_accounts(
        spark, odd_tables, base, into=f"{tmp_path}/purged"
    )
    assert_matches_sql(
        purged_df, odd_tables, sql.load_statement("purge_deleted_accounts")
    )
    with pytest.raises(ValueError, match="did not create"):
        landed_files.purge_deleted_accounts(spark, odd_tables, base)
    expired_sql = "FROM landed_files JOIN table_registry ON table_name = tableName"
    expired_sql += " WHERE DATE '2025-03-03' - dt > retention_days"
    expired_df = landed_files.list_expired_files(spark, odd_tables, base).select(
        "file_path"
    )
    assert bag(expired_df) == bag(
        sql_rows(odd_tables, f"SELECT file_path {expired_sql}")
    )
    assert read_csv_files(base) == before

    date_range_sql = "FROM registered_changes WHERE dt BETWEEN '2025-03-13' AND '2025-03-14' GROUP BY ALL"
    expected = sql_rows(
        odd_tables, f"SELECT 'relanded', tableName, dt, count(*) {date_range_sql}"
    )
    assert bag(recovery.land_date_range(spark, odd_tables, base)) == bag(expected)
    assert before.items() < read_csv_files(base).items()


def test_classifier_uses_rarest_feature_in_large_vocabulary(spark):
    common_messages = [
        make_change("wide", {f"k{1_000 * n + key}": 1 for key in range(1_000)})
        for n in range(35)
    ] * 2
    model = train_table_classifier(
        extract_payload_shapes(
            records(spark, *common_messages, make_change("narrow", {"rare": 1}))
        )
    )
    predictions_df = predict_tables(
        extract_payload_shapes(records(spark, '{"rare":7}', '{"unheard of":7}')), model
    )
    assert [
        row.predicted_table for row in predictions_df.orderBy("kafka_offset").collect()
    ] == ["narrow", "wide"]
