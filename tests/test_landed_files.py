"""Tests for line-based reading and maintenance of landed files. Corrupt lines are synthetic."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changequay import LandedFiles, LandingOptions, land_batch, read_landed
from changequay.execution import session_settings
from changequay.functions.csv_fields import split_line
from changequay.operators.landed_audit import find_duplicate_files
from changequay.operators.landed_rows import (
    named_field,
    parse_rows_by_position,
    split_corrupt,
)
from changequay.operators.landed_upkeep import compact_files, erase_lines, with_expiry
from changequay.plans.landed_files import compact_landed_files
from changequay.sources.landed import list_landed, scan_lines
from changequay.sources.line_files import remove_files, write_lines
from changequay.workspace import checkpoint, new_folder
from tests.helpers import (
    bag,
    make_change,
    read_csv_files,
    make_df,
    make_messages_df,
    records,
    sql_rows,
    write_files,
)

MONDAY_FILE = "job1/tableName=parcels/dt=2025-03-03/a.csv"
TUESDAY_FILE = "job2/tableName=parcels/dt=2025-03-04/b.csv"
DEFAULT_PARTITION_FILE = "job2/tableName=007/dt=__HIVE_DEFAULT_PARTITION__/c d%.csv"
UNCOMMITTED_FILE = "job2/tableName=parcels/_temporary/0/dt=2025-03-03/e.csv"
HIDDEN_FILES = [
    MONDAY_FILE.replace("a.csv", name)
    for name in ("_b.csv", ".c.csv", "_metadata.csv", "_a=1.csv")
]
ARCHIVE_SCHEMA = "file_path string, line_no long, line_text string"


def test_split_line_splits_on_unquoted_commas(spark):
    expected_fields = {
        "a,b": ["a", "b"],
        ',"", c ,': ["", "", " c ", ""],
        r'"a,b","say \"hi\"","\\",x\y': ["a,b", 'say "hi"', "\\", "x\\y"],
        'a"b,c': ['a"b', "c"],
        'a,"never, closed': ["a", "never, closed"],
    }
    split_df = make_messages_df(spark, *expected_fields).select(
        "value", split_line(F.col("value"))
    )
    assert dict(split_df.collect()) == expected_fields


@pytest.mark.parametrize(
    ("split_bytes", "whole_bytes"), [("64", 0), ("128m", 200), ("64", 1 << 20)]
)
def test_scan_preserves_line_order_and_header_across_file_splits(
    spark, tmp_path, split_bytes, whole_bytes
):
    lines_by_path = {
        MONDAY_FILE: [
            "id,note",
            *(f"{n},{'x' * (n % 7)}" for n in range(60)),
            "",
            "id,note",
            " ",
        ],
        DEFAULT_PARTITION_FILE: ["code", *map(str, range(40))],
        TUESDAY_FILE: ["only,a,header"],
        **dict.fromkeys(HIDDEN_FILES, ["id", *map(str, range(90))]),
    }
    contents = {path: "\n".join(lines) + "\n" for path, lines in lines_by_path.items()}
    base = write_files(
        tmp_path,
        contents
        | dict.fromkeys(
            (UNCOMMITTED_FILE, f"{MONDAY_FILE}.d/too_deep.csv"), contents[MONDAY_FILE]
        ),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        actual = (
            scan_lines(spark, LandedFiles(base), whole_bytes)
            .orderBy("file_path", "line_no")
            .collect()
        )
    assert [
        (row.file_path, row.header, row.line_text, row.line_no == 1) for row in actual
    ] == [
        (path, lines_by_path[path][0], line, n == 0)
        for path in sorted(lines_by_path)
        for n, line in enumerate(lines_by_path[path])
    ]
    assert len({(row.file_path, row.line_no) for row in actual}) == len(actual)


def test_selection_prunes_files_by_table_and_date(spark, tmp_path):
    base = write_files(
        tmp_path,
        dict.fromkeys(
            (MONDAY_FILE, TUESDAY_FILE, DEFAULT_PARTITION_FILE, UNCOMMITTED_FILE),
            "id\n1\n",
        ),
    )
    selection = LandedFiles(
        base, table="parcels", dates=(date(2025, 3, 4), date(2025, 3, 9))
    )
    assert [row.file_path for row in list_landed(spark, selection).collect()] == [
        TUESDAY_FILE
    ]
    assert [
        uri.endswith(TUESDAY_FILE) for uri in scan_lines(spark, selection).inputFiles()
    ] == [True]
    assert scan_lines(spark, LandedFiles(base, table="never_sent")).isEmpty()


def test_detects_corrupt_lines_regardless_of_column_pruning(spark, tmp_path):
    corrupt_lines = [
        "1",
        "1,2.5,true,extra",
        "x,2.5,true",
        "1.0,2.5,true",
        "1,2d,true",
        "1,2.5,TRUE",
        f"{2**63},,",
    ]
    base = write_files(
        tmp_path,
        {
            DEFAULT_PARTITION_FILE: "\n".join(
                ["any,header", "1,2.5,true", '"2",,""', "", *corrupt_lines]
            )
        },
    )
    parsed_df = parse_rows_by_position(
        scan_lines(spark, LandedFiles(base)),
        {"id": "long", "a.b": "double", "ok": "boolean"},
    )
    valid_df, corrupt_df = split_corrupt(parsed_df)
    assert bag(valid_df) == bag(
        [(1, 2.5, True, "job2", "007", None), (2, None, None, "job2", "007", None)]
    )
    assert valid_df.select("job_id").count() == 2
    assert bag(corrupt_df) == bag(("job2", "007", None, line) for line in corrupt_lines)


def test_duplicate_files_require_identical_lines_in_same_order(spark):
    lines_by_job = {
        "job1": ["id", "1", "2"],
        "job2": ["id", "1", "2"],
        "job3": ["id", "1", "2"],
        "reordered": ["id", "2", "1"],
        "longer": ["id", "1", "2", ""],
        "renamed": ["ID", "1", "2"],
        "bare1": ["id"],
        "bare2": ["id"],
    }
    rows = [
        (MONDAY_FILE.replace("job1", job), n, line)
        for job in lines_by_job
        for n, line in enumerate(lines_by_job[job], start=1)
    ]
    duplicates_df = find_duplicate_files(make_df(spark, rows, ARCHIVE_SCHEMA)).select(
        "file_path", "original_path"
    )
    assert bag(duplicates_df) == bag(
        (MONDAY_FILE.replace("job1", job), MONDAY_FILE) for job in ("job2", "job3")
    )


def test_compaction_sizes_files_per_partition_and_preserves_bytes(spark, tmp_path):
    def count_lines_by_header(base) -> Counter:
        split_files = (
            (path.split("/")[1:3], content.split(b"\n"))
            for path, content in read_csv_files(base).items()
        )
        return Counter(
            (*partition, header, line)
            for partition, (header, *lines) in split_files
            for line in lines
            if line
        )

    files = {MONDAY_FILE: "id\n1\n1\n", DEFAULT_PARTITION_FILE: b"id\n\xff\r\n\n"}
    for run in range(50):
        files[MONDAY_FILE.replace("job1", f"run{run}")] = "id,note\n" + "".join(
            f"{20 * run + n},row\n" for n in range(20)
        )
    source_base = write_files(tmp_path / "old", files)
    report_df = compact_files(
        spark, LandedFiles(source_base), f"{tmp_path}/new", "merged", file_bytes=2_000
    )
    assert count_lines_by_header(tmp_path / "new") == count_lines_by_header(source_base)
    sizes_df = report_df.select("header", "n_lines", "n_files_after")
    assert bag(sizes_df) == bag([("id,note", 1000, 4), ("id", 2, 1), ("id", 1, 1)])
    with pytest.raises(ValueError, match="already holds landed files"):
        compact_files(spark, LandedFiles(source_base), f"{tmp_path}/new", "merged")


def test_compaction_preserves_multiline_rows_and_source_partitions(spark, tmp_path):
    options = LandingOptions(["parcels"], by_source=True)
    rows = [
        (source, f"{n}\n\nmiddle\n{n}")
        for n in range(30)
        for source in ("north", "south")
    ]
    log_df = records(
        spark,
        *(
            make_change("parcels", {"note": note}, source=source)
            for source, note in rows
        ),
    )
    for job_id in ("job1", "job2"):
        land_batch(log_df, f"{tmp_path}/old/{job_id}", options)
    original, compacted = (
        LandedFiles(f"{tmp_path}/{base}", outer_levels=options.outer_levels)
        for base in ("old", "new")
    )
    compact_files(spark, original, compacted.base, "merged")
    assert len(read_csv_files(compacted.base)) == 2
    assert bag(
        read_landed(spark, compacted, {"note": "string"}).select("source_name", "note")
    ) == bag(rows * 2)


def test_compaction_job_accounts_for_every_line(spark, odd_tables):
    expected_sql = """
        SELECT tableName, dt, header, count(*), sum(n_lines), sum(data_bytes), 1 FROM landed_files
        WHERE tableName IS NOT NULL GROUP BY tableName, dt, header HAVING sum(n_lines) > 0
    """
    assert bag(compact_landed_files(spark, odd_tables)) == bag(
        sql_rows(odd_tables, expected_sql)
    )


@pytest.mark.parametrize("in_place", [True, False])
def test_erasure_rewrites_only_affected_files(spark, tmp_path, in_place):
    before = {
        MONDAY_FILE: b'note,id\nz,3\ngone,1\n\nbad,1,extra\ngone,"1"\na,2\n',
        TUESDAY_FILE: b"id\n2\n",
        DEFAULT_PARTITION_FILE: b"id\n1\n",
    }
    rewritten = {
        MONDAY_FILE: b"note,id\nz,3\n\nbad,1,extra\na,2\n",
        DEFAULT_PARTITION_FILE: b"id\n",
    }
    base, output_dir = (
        (new_folder(spark, "landed"), None)
        if in_place
        else (f"{tmp_path}/old", f"{tmp_path}/new")
    )
    files = LandedFiles(write_files(base, before))
    erased_ids_df = make_df(spark, [(1,)], "id long")
    assert bag(
        erase_lines(spark, files, named_field("id", "long"), erased_ids_df, output_dir)
    ) == bag([(MONDAY_FILE, 2), (DEFAULT_PARTITION_FILE, 1)])
    if in_place:
        assert read_csv_files(base) == before | rewritten
    else:
        assert (read_csv_files(base), read_csv_files(output_dir)) == (before, rewritten)


def test_retention_removes_only_expired_files_and_is_idempotent(spark):
    base = write_files(
        new_folder(spark, "landed"),
        dict.fromkeys(
            (MONDAY_FILE, TUESDAY_FILE, DEFAULT_PARTITION_FILE, UNCOMMITTED_FILE),
            "id\n1\n",
        ),
    )
    registry_df = make_df(
        spark, [("parcels", 6), ("007", 0)], "table_name string, retention_days int"
    )
    expiry_df = checkpoint(
        with_expiry(
            list_landed(spark, LandedFiles(base)), registry_df, date(2025, 3, 10)
        )
    )
    for _ in range(2):
        remove_files(expiry_df.filter("is_expired"), base)
        assert set(read_csv_files(base)) == {
            TUESDAY_FILE,
            DEFAULT_PARTITION_FILE,
            UNCOMMITTED_FILE,
        }


def test_files_not_created_by_current_run_are_not_deleted_or_overwritten(
    spark, tmp_path
):
    files = LandedFiles(write_files(tmp_path, {MONDAY_FILE: "id\n1\n"}))
    with pytest.raises(ValueError, match="did not create"):
        remove_files(list_landed(spark, files), files.base)
    with pytest.raises(ValueError, match="did not create"):
        erase_lines(
            spark, files, named_field("id", "long"), make_df(spark, [(1,)], "id long")
        )
    write_lines(make_df(spark, [(MONDAY_FILE, 1, "other")], ARCHIVE_SCHEMA), files.base)
    assert read_csv_files(tmp_path) == {MONDAY_FILE: b"id\n1\n"}


def test_write_lines_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(spark, [("a/../../escaped.csv", 1, "id")], ARCHIVE_SCHEMA)
    with pytest.raises(PySparkException, match="leaves the base folder"):
        write_lines(lines_df, f"{tmp_path}/base")
    assert not read_csv_files(tmp_path)


def test_hidden_files_are_read_compacted_and_purged(spark, tmp_path):
    content = b"__source_ts_ms,id\n5,1\n\xff,2\n"
    files = LandedFiles(
        write_files(
            tmp_path / "base", dict.fromkeys([MONDAY_FILE, *HIDDEN_FILES], content)
        )
    )
    assert bag(read_landed(spark, files, {"id": "long"}).select("id")) == {
        (1,): 5,
        (2,): 5,
    }
    compact_files(spark, files, f"{tmp_path}/compacted", "job")
    assert list(read_csv_files(tmp_path / "compacted").values()) == [
        content + b"5,1\n\xff,2\n" * 4
    ]
    erase_lines(
        spark,
        files,
        named_field("id", "long"),
        spark.range(2, 3),
        into=f"{tmp_path}/purged",
    )
    assert read_csv_files(tmp_path / "purged") == dict.fromkeys(
        [MONDAY_FILE, *HIDDEN_FILES], b"__source_ts_ms,id\n5,1\n"
    )
