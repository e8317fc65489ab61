"""Tests for parsing JSON messages into typed rows with a source date. Malformed messages are synthetic."""

from datetime import date

import pytest

from changequay.model import CAPTURE_KEYS
from changequay.operators.schemas import (
    drop_capture_metadata,
    infer_schema,
    json_to_columns,
    rename_table_column,
    parse_table_changes,
    with_source_date,
)
from tests.helpers import bag, make_change, make_df, make_messages_df, noon_ms, records


def test_inferred_schema_matches_spark_json_reader(spark, tmp_path):
    messages = [
        '{"whole":1,"mixed":1,"either":1,"never":null,"Flag":true,"day":"2025-03-03","a.b":1,"_x":{"p":1},"list":[1]}',
        '{"whole":-2,"mixed":2.5,"either":"x","power":1e3,"_x":{"q":["r"]},"list":[2.5],"clash":[1]}',
        '{"round":7.0,"list":null,"clash":{"k":1}}',
    ]
    (tmp_path / "messages.json").write_text("\n".join(messages))
    assert (
        infer_schema(make_messages_df(spark, *messages))
        == spark.read.json(str(tmp_path)).schema
    )


def test_integers_beyond_64_bits_keep_full_precision(spark):
    df = json_to_columns(
        make_messages_df(spark, '{"ref":1}', f'{{"ref":{10**23 + 1}}}')
    )
    assert df.dtypes == [("ref", "decimal(38,0)")]
    assert bag(df) == bag([(1,), (10**23 + 1,)])


def test_malformed_message_yields_null_fields_and_corrupt_record(spark):
    truncated_json = '{"__table":"parcels","size":2,"colour":"re'
    df = json_to_columns(
        make_messages_df(
            spark,
            '{"__table":"parcels","size":1}',
            '{"colour":"red"}',
            truncated_json,
            " \n",
        )
    )
    assert (
        df.schema.simpleString()
        == "struct<__table:string,_corrupt_record:string,colour:string,size:bigint>"
    )
    assert bag(df) == bag(
        [
            ("parcels", None, None, 1),
            (None, None, "red", None),
            (None, truncated_json, None, None),
        ]
    )


def test_keys_differing_only_in_case_become_separate_columns(spark):
    df = json_to_columns(make_messages_df(spark, '{"rate":1,"Rate":"two"}', "{"))
    assert df.columns == ["Rate", "_corrupt_record", "rate"]
    assert bag(df) == bag([("two", None, 1), (None, "{", None)])


def test_empty_input_yields_no_columns(spark):
    assert json_to_columns(make_messages_df(spark)).columns == []


def test_parsing_rejects_columns_other_than_value(spark):
    with pytest.raises(ValueError, match="only a column named 'value' of type string"):
        json_to_columns(make_df(spark, [], "n int, value string"))


@pytest.mark.parametrize(
    ("zone", "days"),
    [
        ("UTC", [31, 1, 1, 2]),
        ("America/New_York", [31, 31, 1, 1]),
        (None, [1, 1, 2, 2]),
    ],
    ids=["utc", "named zone", "session zone"],
)
def test_source_date_rolls_over_at_midnight(spark, zone, days):
    timestamps_df = make_df(
        spark,
        [(-1,), (0,), (86_399_999,), (86_400_000,), (None,)],
        "__source_ts_ms long",
    )
    assert [
        row.dt and row.dt.day for row in with_source_date(timestamps_df, zone).collect()
    ] == [*days, None]


@pytest.mark.parametrize(
    ("step", "schema", "complaint"),
    [
        (with_source_date, "n int", "'__source_ts_ms' of type bigint"),
        (
            with_source_date,
            "__source_ts_ms double",
            "'__source_ts_ms' of type bigint, found double",
        ),
        (rename_table_column, "n int", "'__table' of type string"),
        (
            rename_table_column,
            "__table double",
            "'__table' of type string, found double",
        ),
    ],
)
def test_rejects_missing_or_mistyped_metadata_column(spark, step, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        step(make_df(spark, [], schema))


def test_rename_table_column_preserves_column_order(spark):
    assert rename_table_column(
        make_df(spark, [], "a int, __table string, z int")
    ).columns == ["a", "tableName", "z"]


@pytest.mark.parametrize("present", [CAPTURE_KEYS, CAPTURE_KEYS[:2]])
def test_drops_capture_metadata_columns_when_present(spark, present):
    df = make_df(
        spark, [], ", ".join(f"{name} string" for name in ("a", "__op", *present))
    )
    assert drop_capture_metadata(df).columns == ["a", "__op"]


def test_schema_is_inferred_per_table(spark):
    log_df = records(
        spark,
        make_change("parcels", {"size": 1}),
        make_change("crates", {"size": " L "}, op="d"),
        None,
        "{",
    )
    parcels_df = parse_table_changes(log_df, "parcels")
    crates_df = parse_table_changes(log_df, "crates")
    assert parcels_df.columns == ["__op", "__source_ts_ms", "tableName", "size", "dt"]
    assert bag(parcels_df) == bag([("c", noon_ms(3), "parcels", 1, date(2025, 3, 3))])
    assert bag(crates_df) == bag([("d", noon_ms(3), "crates", " L ", date(2025, 3, 3))])
    assert parse_table_changes(log_df, "absent").isEmpty()
