"""Tests for landing a single batch and reading it back. Malformed messages are synthetic."""

import json
from datetime import date
from itertools import product
from pathlib import PurePath

import pytest

from changequay import (
    DeclaredSchema,
    LandedFiles,
    LandingOptions,
    land_batch,
    read_landed,
)
from changequay.execution import session_settings
from changequay.operators.landing import QUARANTINE_FOLDER, read_quarantine
from tests.helpers import bag, make_change, read_csv_files, noon_ms, records


@pytest.fixture
def land(spark, tmp_path):
    def land_values(values, tables=("parcels",), quarantine=None, **settings):
        return land_batch(
            records(spark, *values),
            f"{tmp_path}/job",
            LandingOptions(tables, **settings),
            quarantine,
        )

    return land_values


@pytest.fixture
def read(spark, tmp_path):
    def read_columns(lossless=False, **columns):
        return bag(
            read_landed(spark, LandedFiles(str(tmp_path)), columns, lossless).select(
                *columns
            )
        )

    return read_columns


def contents_by_folder(base) -> dict[str, str]:
    return {
        str(PurePath(path).parent): content.decode()
        for path, content in read_csv_files(base).items()
    }


def test_files_are_partitioned_by_table_and_date_with_sorted_columns(land, tmp_path):
    report = land(
        [
            make_change("parcels", {"size": 1, "Zone": "a,b"}),
            make_change("parcels", {"size": 2}, op="d", ms=noon_ms(4)),
            make_change("crates", {"size": "L"}),
            make_change("unlisted"),
            None,
        ],
        tables=["parcels", "crates", "never_sent"],
    )
    assert contents_by_folder(tmp_path) == {
        "job/tableName=parcels/dt=2025-03-03": f'Zone,__op,__source_ts_ms,size\n"a,b",c,{noon_ms(3)},1\n',
        "job/tableName=parcels/dt=2025-03-04": f"Zone,__op,__source_ts_ms,size\n,d,{noon_ms(4)},2\n",
        "job/tableName=crates/dt=2025-03-03": f"__op,__source_ts_ms,size\nc,{noon_ms(3)},L\n",
    }
    assert sorted(path.name for path in (tmp_path / "job").iterdir()) == [
        "tableName=crates",
        "tableName=parcels",
    ]
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert (report.n_records, report.n_tombstones) == (5, 1)
    assert (report.rejected, report.landed) == (
        {"unregistered": 1},
        {"crates": 1, "parcels": 2},
    )


def test_spark_csv_reader_reads_landed_table_by_position(spark, land, tmp_path):
    land(
        [
            make_change("parcels", {"weight": 2.0, "label": "x", "n": 1}),
            make_change("parcels", {"weight": 3, "n": 2}, op="d"),
        ]
    )
    schema = "__op string, __source_ts_ms long, label string, n int, weight double, tableName string, dt date"
    strict_options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "basePath": f"{tmp_path}/job",
    }
    df = (
        spark.read.schema(schema)
        .options(**strict_options)
        .csv(f"{tmp_path}/job/tableName=parcels")
    )
    partition_values = ("parcels", date(2025, 3, 3))
    assert bag(df) == bag(
        [
            ("c", noon_ms(3), "x", 1, 2.0, *partition_values),
            ("d", noon_ms(3), None, 2, 3.0, *partition_values),
        ]
    )


def test_rejected_records_are_quarantined_byte_for_byte(spark, land, read, tmp_path):
    bad_timestamp = make_change("parcels", ms="soon")
    unregistered = make_change("other")
    land(
        [
            b"\xff{",
            "{}",
            unregistered,
            bad_timestamp,
            None,
            make_change("parcels", {"id": 1}),
        ],
        quarantine=f"{tmp_path}/quarantine",
    )
    quarantined = (
        read_quarantine(spark, f"{tmp_path}/quarantine")
        .orderBy("kafka_offset")
        .collect()
    )
    assert [(row.kafka_offset, row.reason, row.value) for row in quarantined] == [
        (0, "malformed", b"\xff{"),
        (1, "untagged", b"{}"),
        (2, "unregistered", unregistered.encode()),
        (3, "bad_timestamp", bad_timestamp.encode()),
    ]
    assert read(id="long") == bag([(1,)])


def test_schema_drift_does_not_misalign_columns(land, read):
    land([make_change("parcels", {"a": 1, "b": "old"})])
    land([make_change("parcels", {"a": 2, "c": "new", "d": True})])
    assert read(a="long", b="string", c="string", d="boolean") == bag(
        [(1, "old", None, None), (2, None, "new", True)]
    )


@pytest.mark.parametrize("lossless", [False, True])
def test_special_character_combinations_round_trip(land, read, lossless):
    characters = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "😀",
        "\x00",
        "\ufeff",
    ]
    notes = [
        None,
        "null",
        "\\N",
        "x" * 70_000,
        *(
            "".join(combination)
            for n in range(4)
            for combination in product(characters, repeat=n)
        ),
    ]
    land(
        [
            make_change("parcels", {"Note": note, "id": n, "note": note})
            for n, note in enumerate(notes)
        ],
        lossless=lossless,
    )
    if not lossless:
        notes = [
            (note or "").strip("".join(map(chr, range(0x21)))) or None for note in notes
        ]
    expected = bag(enumerate(notes))
    assert read(lossless, id="long", Note="string") == expected
    assert read(lossless, id="long", note="string") == expected


def test_nested_values_land_as_json_text(land, read):
    spot = {"x": 1.5, "why": {"z": None}}
    tags = ["a,b", None, 'q"']
    land([make_change("parcels", {"spot": spot, "tags": tags})])
    [row] = read(spot="string", tags="string")
    assert list(map(json.loads, row)) == [spot, tags]


def test_only_strings_parsable_as_column_type_keep_quotes(land, read):
    messages = [
        make_change("parcels", {"id": raw_id, "other": "3"})
        for raw_id in (3, "3", "3\n", 3.0, "a1b2")
    ]
    land(
        [*messages, make_change("crates", {"id": "4"})],
        ["parcels", "crates"],
        typed_columns={"parcels": {"id": "long"}},
    )
    assert read(id="string") == bag(zip(["3", '"3"', '"3\\n"', "3.0", "a1b2", "4"]))
    assert read(id="long", other="long") == {(3, 3): 1, (None, 3): 4, (4, None): 1}


def test_keys_named_like_source_partition_columns_keep_their_values(
    spark, land, tmp_path
):
    payload = {"source_name": "own", "source_schema": "too", "__parse_error": "none"}
    land(
        [make_change("parcels", payload, source="a/b"), make_change("crates")],
        ["parcels", "crates"],
        by_source=True,
    )
    partition_dir = (
        "job/source_name=a%2Fb/source_schema=public/tableName=parcels/dt=2025-03-03"
    )
    header = "__op,__parse_error,__source_ts_ms,source_name,source_schema"
    assert (
        contents_by_folder(tmp_path)[partition_dir]
        == f"{header}\nc,none,{noon_ms(3)},own,too\n"
    )


def test_newline_in_key_does_not_drop_columns(land, read):
    land(
        [
            make_change("parcels", {"id": 1, "a\nb": 5, 'A"\n': 6}),
            make_change("parcels", {"id": 2}),
        ]
    )
    assert read(**{"id": "long", "a\nb": "long"}) == bag([(1, 5), (2, None)])


def test_too_wide_message_is_quarantined_intact_without_failing_batch(
    spark, land, read, tmp_path
):
    wide_message = make_change("parcels", {f"k{n}": n for n in range(500_001)})
    report = land(
        [
            wide_message,
            make_change("parcels", {"id": 1}),
            make_change("crates", {"id": 2}),
        ],
        ["parcels", "crates"],
    )
    assert (report.rejected, read(id="long")) == (
        {"too_many_columns": 1},
        bag([(1,), (2,)]),
    )
    assert (
        read_quarantine(spark, f"{tmp_path}/job/{QUARANTINE_FOLDER}").first().value
        == wide_message.encode()
    )


def test_column_limit_quarantines_only_messages_with_rarest_keys(
    spark, land, read, tmp_path
):
    messages = [
        make_change("parcels", {"id": n, f"k{n}": n} if n < 5 else {"id": n})
        for n in range(8)
    ]
    land(messages, quarantine=f"{tmp_path}/quarantine", max_columns=12)
    assert read(id="long") == bag(zip([0, 1, 5, 6, 7]))
    assert bag(
        read_quarantine(spark, f"{tmp_path}/quarantine").select("kafka_offset")
    ) == bag(zip([2, 3, 4]))


def test_declared_schema_keeps_header_stable_and_rescues_mismatched_fields(
    land, read, tmp_path
):
    declared = {
        "parcels": DeclaredSchema(
            {"size": "long", "__op": "string", "__source_ts_ms": "long", "id": "long"}
        )
    }
    land(
        [make_change("parcels", {"id": 1, "size": 5, "unused": None})],
        declared=declared,
    )
    land(
        [make_change("parcels", {"id": 2, "size": "L", "Size": [1]})], declared=declared
    )
    headers = {content.split(b"\n")[0] for content in read_csv_files(tmp_path).values()}
    assert headers == {b"__op,__source_ts_ms,id,size,__rescued"}
    assert read(id="long", size="long", __rescued="string") == bag(
        [(1, 5, None), (2, None, '{"size":"L","Size":[1]}')]
    )


def test_keys_colliding_by_case_or_with_partition_columns_do_not_fail_batch(
    spark, land, tmp_path
):
    land(
        [
            make_change(
                "parcels",
                {
                    "rate": 1,
                    "Rate": 2,
                    "dt": "x",
                    "tableName": "y",
                    "a.b": 3,
                    "c`d": 4,
                    "value": 5,
                },
            )
        ]
    )
    assert contents_by_folder(tmp_path) == {
        "job/tableName=parcels/dt=2025-03-03": f"Rate,__op,__source_ts_ms,a.b,c`d,rate,value\n2,c,{noon_ms(3)},3,4,1,5\n"
    }
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_unusual_table_names_round_trip_as_partition_values(spark, land, tmp_path):
    names = ["007", "a b ", "a/b:c%20+*", "entrepôts"]
    land([make_change(name) for name in names], tables=names)
    for name in names:
        assert bag(
            read_landed(spark, LandedFiles(str(tmp_path), table=name), {}).select(
                "tableName"
            )
        ) == bag([(name,)])


def test_each_source_gets_its_own_partition(land, tmp_path):
    land(
        [
            make_change("parcels", source="north"),
            make_change("parcels", source="", schema=None),
        ],
        by_source=True,
    )
    assert set(contents_by_folder(tmp_path)) == {
        "job/source_name=north/source_schema=public/tableName=parcels/dt=2025-03-03",
        "job/source_name=unknown/source_schema=unknown/tableName=parcels/dt=2025-03-03",
    }


def test_only_skewed_date_partition_is_split_across_files(spark, tmp_path):
    messages = [
        make_change("parcels", {"id": n}, ms=noon_ms(3 if n % 500 else 4))
        for n in range(20_000)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        land_batch(
            records(spark, *messages).repartition(8),
            str(tmp_path),
            LandingOptions(["parcels"]),
        )
    n_files = bag((PurePath(path).parent.name,) for path in read_csv_files(tmp_path))
    assert n_files["dt=2025-03-03",] >= 4
    assert n_files["dt=2025-03-04",] == 1
