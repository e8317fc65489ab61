"""Tests for reconciling and repairing landed data. Invalid source timestamps are synthetic."""

import json
from datetime import date

import pytest

from changequay import JobFolders, LandedFiles, LandingOptions, land_batch, read_landed
from changequay.operators.repair import (
    reconcile_with_log,
    repair_source_timestamps,
    overwrite_date_partitions,
)
from changequay.workspace import new_folder
from tests.helpers import bag, make_change, read_csv_files, noon_ms, records

OPTIONS = LandingOptions(["parcels"])


def make_parcel_change(row_id: int, day: int) -> str:
    return make_change("parcels", {"id": row_id}, ms=noon_ms(day))


def test_reconciliation_counts_missing_and_duplicate_rows_separately(spark, tmp_path):
    land_batch(
        records(
            spark,
            make_parcel_change(1, 3),
            make_parcel_change(1, 3),
            make_parcel_change(3, 4),
            make_parcel_change(3, 4),
        ),
        f"{tmp_path}/job1",
        OPTIONS,
    )
    log_df = records(
        spark,
        make_parcel_change(1, 3),
        make_parcel_change(2, 3),
        make_parcel_change(3, 4),
        make_parcel_change(3, 4),
        make_parcel_change(4, 5),
    )
    counts_by_day = {
        row.dt.day: row[2:]
        for row in reconcile_with_log(log_df, str(tmp_path), OPTIONS).collect()
    }
    assert counts_by_day == {3: (2, 2, 1, 1), 4: (2, 2, 0, 0), 5: (1, 0, 1, 0)}


def test_repair_changes_only_source_timestamp(spark):
    payload = {
        "n": 7.0,
        "ref": 10**23 + 1,
        'a"b': "1",
        "none": None,
        "inner": {"__source_ts_ms": "x", "list": [1.5]},
    }
    cases = [
        ("0042", "text", 42),
        (1_741_000_000_123.9, "fraction", 1_741_000_000_123),
        (1_741_000_000_123_999, "micros", 1_741_000_000_123),
        (9_741_000_000_123_999_999, "nanos", 9_741_000_000_123),
        *(
            (raw_ts, "arrival", noon_ms(3))
            for raw_ts in (
                None,
                "-1",
                "1" * 14,
                "١٢",
                -0.5,
                1e13,
                10**14,
                -(10**15),
                [1],
            )
        ),
    ]
    rejected_df = records(
        spark, *(make_change("parcels", payload, ms=raw_ts) for raw_ts, _, _ in cases)
    )
    actual = repair_source_timestamps(rejected_df).orderBy("kafka_offset").collect()
    assert [(row.repair, json.loads(row.value)) for row in actual] == [
        (rule, json.loads(make_change("parcels", payload, ms=ms)))
        for _, rule, ms in cases
    ]


def test_partition_overwrite_is_idempotent_and_preserves_other_dates(spark):
    folders = JobFolders(new_folder(spark, "landing"), "main", "job1")
    day = date(2025, 3, 4)
    land_batch(
        records(spark, make_parcel_change(1, 3), make_parcel_change(2, 4)),
        folders.output,
        OPTIONS,
    )
    other_partition_dir = f"{folders.output}/tableName=parcels/dt=2025-03-03"
    before = read_csv_files(other_partition_dir)
    for _ in range(2):
        overwrite_date_partitions(
            records(
                spark,
                make_parcel_change(2, 4),
                make_parcel_change(3, 4),
                make_parcel_change(4, 3),
            ),
            folders,
            OPTIONS,
            day,
            day,
        )
    assert bag(
        read_landed(spark, LandedFiles(folders.base), {"id": "long"}).select("id")
    ) == bag([(1,), (2,), (3,)])
    assert read_csv_files(other_partition_dir) == before


def test_partition_overwrite_rejects_directory_not_created_by_current_run(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="did not create"):
        overwrite_date_partitions(
            records(spark),
            JobFolders(str(tmp_path), "main", "job1"),
            OPTIONS,
            date.min,
            date.min,
        )
