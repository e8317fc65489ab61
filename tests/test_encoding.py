"""Tests for encoding table rows as change events."""

import json

import pyarrow.parquet as pq
import pytest

from changequay import append_records, read_log
from changequay.operators.encoding import encode_changes
from changequay.operators.messages import parse_changes
from changequay.plans.publishing import encode_nested_rows
from tests.helpers import make_df, ms_to_datetime, noon_ms


def test_nested_rows_round_trip_through_change_events(spark, odd_tables):
    metadata = {
        "__op": "c",
        "__table": "devices",
        "__name": "extract",
        "__source_schema": "public",
        "__lsn": 0,
        "__txId": 0,
        "__source_ts_ms": 1_740_960_000_000,
        "__ts_ms": 1_740_960_000_000,
        "__deleted": "false",
    }
    devices = pq.read_table(f"{odd_tables}/device_extract.parquet").to_pylist()
    events = encode_nested_rows(spark, odd_tables).orderBy("id").collect()
    assert [json.loads(event.value) for event in events] == [
        device | metadata for device in devices
    ]
    assert [event[2:] for event in events] == [
        (14, None, None, False, None, None, None),
        (14, "", 0, True, None, 1.0, 0),
        (14, " west ", 55, True, -0.5, 1e21, 3),
    ]


def test_encodes_timestamps_as_utc_strings_and_flags_deletes(spark):
    df = make_df(spark, [(ms_to_datetime(noon_ms(3) + 999),)], "`seen.at` timestamp")
    [(topic, value)] = encode_changes(
        df, "north", "parcels", noon_ms(4), op="d"
    ).collect()
    assert topic == "north"
    assert (
        json.loads(value).items()
        >= {"seen.at": "2025-03-03T12:00:00Z", "__op": "d", "__deleted": "true"}.items()
    )


def test_rejects_reserved_metadata_column_name(spark):
    with pytest.raises(ValueError, match="__lsn"):
        encode_changes(make_df(spark, [], "__lsn long"), "north", "parcels", 0)


def test_published_records_get_unique_increasing_offsets(spark, tmp_path):
    for ms in (1, 2):
        append_records(
            encode_changes(spark.range(50), "north", "parcels", ms), f"{tmp_path}/log"
        )
    sorted_changes = (
        parse_changes(read_log(spark, f"{tmp_path}/log"))
        .orderBy("kafka_offset")
        .collect()
    )
    assert (
        len({(row.kafka_partition, row.kafka_offset) for row in sorted_changes}) == 100
    )
    assert [row["__source_ts_ms"] for row in sorted_changes] == [1] * 50 + [2] * 50
