"""Tests that limit join volume and repeated work when repairing landed files. File corruption is synthetic."""

import pytest
from pyspark.sql import functions as F

from changequay.execution import session_settings
from changequay.operators import joins
from changequay.operators.landed_repair import QUARANTINE, repair_landed_files
from changequay.workspace import BROADCAST_LIMIT, new_folder
from tests.helpers import (
    bag,
    make_change,
    read_csv_files,
    ms_to_datetime,
    records,
    write_files,
)

FILE = "night/tableName=t/dt=1970-01-01/a.csv"


@pytest.mark.parametrize(("bitmap_words", "most_joined"), [(1 << 19, 50), (1, 1_000)])
def test_repair_joins_only_candidate_rows_and_preserves_valid_ones(
    spark, monkeypatch, bitmap_words, most_joined
):
    log_df = records(spark, *(make_change("t", {"id": n}, ms=5) for n in range(2_000)))
    valid_csv = "__op,__source_ts_ms,id\n\n" + "".join(
        f"c,5,{n}\n" for n in range(20, 2_000)
    )
    base_uri = new_folder(spark, "damaged")
    base = write_files(
        base_uri.removeprefix("file:"), {FILE: valid_csv + "c,5,0\nc,5\nc,5,0\n"}
    )
    join_row_counts = []
    original_join = joins.join_hot_keys

    def spy_on_join(rows, table, key, how):
        if key == "signature":
            join_row_counts.append(rows.count())
        return original_join(rows, table, key, how)

    monkeypatch.setattr(joins, "join_hot_keys", spy_on_join)
    monkeypatch.setattr(joins, "_BITMAP_WORDS", bitmap_words, raising=False)
    with session_settings(spark, {BROADCAST_LIMIT: "500"}):
        counts = bag(repair_landed_files(log_df, base_uri, ["t"]))

    day = ms_to_datetime(5).date()
    assert counts == bag(
        [("night", "t", day, 1_983, 3, 1_980), ("repair", "t", day, 0, 0, 20)]
    )
    assert read_csv_files(base)[FILE].decode() == valid_csv
    quarantined_df = spark.read.parquet(f"{base_uri}/{QUARANTINE}").select(
        "line_no", "line_text"
    )
    assert bag(quarantined_df) == bag(
        [(1_983, "c,5,0"), (1_984, "c,5"), (1_985, "c,5,0")]
    )
    assert len(join_row_counts) == 2 and max(join_row_counts) <= most_joined


def test_key_bitmap_split_preserves_rows_and_never_excludes_present_or_null_keys(spark):
    keys_df = spark.range(3_000).select(
        F.when(F.col("id") > 0, F.col("id")).alias("key")
    )
    candidates, absent = map(
        bag, joins.KeyBitmap.of(keys_df.filter("key % 10 = 0"), "key").split(keys_df)
    )
    assert candidates + absent == bag(keys_df)
    assert all(key is not None and key % 10 for (key,) in absent)
    assert candidates.total() < 310
