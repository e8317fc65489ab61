"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changequay.functions.times import HOUR_MS, day_start_ms
from changequay.model import RECORD_SCHEMA
from changequay.plans.sql import with_shared_ctes


def noon_ms(day: int) -> int:
    """Return noon UTC on the given day of March 2025, in epoch milliseconds."""
    return day_start_ms(date(2025, 3, day)) + 12 * HOUR_MS


def ms_to_datetime(ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


def make_change(
    table,
    payload=None,
    op="c",
    ms=noon_ms(3),
    lsn=1,
    tx=1,
    source="db",
    schema="public",
) -> str:
    """Build a JSON change event in the CDC connector's format."""
    metadata = {
        "__op": op,
        "__name": source,
        "__table": table,
        "__lsn": lsn,
        "__txId": tx,
        "__source_ts_ms": ms,
        "__source_schema": schema,
        "__ts_ms": noon_ms(3),
        "__deleted": "true",
    }
    return json.dumps({**(payload or {}), **metadata}, ensure_ascii=False)


def make_record(
    value, offset=0, topic="main", partition=0, key=None, arrived_ms=noon_ms(3)
) -> tuple:
    key, value = (
        part.encode() if isinstance(part, str) else part for part in (key, value)
    )
    return topic, partition, offset, ms_to_datetime(arrived_ms), 0, key, value


def make_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(schema)), schema
    )


def make_messages_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "value string")


def records(spark, *values, topic="main", first_offset=0):
    """Build a DataFrame of records from ``values``, with consecutive offsets in one topic partition."""
    return make_df(
        spark,
        [make_record(value, n, topic) for n, value in enumerate(values, first_offset)],
        RECORD_SCHEMA,
    )


def bag(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def read_csv_files(base) -> dict[str, bytes]:
    """Return the contents of every CSV file under ``base``, keyed by relative path."""
    return {
        str(path.relative_to(base)): path.read_bytes()
        for path in Path(base).rglob("*.csv")
    }


def write_files(base, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        path = Path(base, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(base)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs, and return its rows as tuples."""
    return list(zip(*run_sql(data_dir, with_shared_ctes(sql)).to_pydict().values()))


def assert_matches_sql(result, data_dir: str, statement: str) -> None:
    """Assert that ``result`` has the query's columns and rows, in any order. Doubles are compared to 12 digits."""

    def normalize(value):
        if isinstance(value, datetime) and value.tzinfo is None:
            return value.replace(tzinfo=timezone.utc)
        return f"{value:.12g}" if isinstance(value, float) else value

    def to_multiset(table: pa.Table) -> Counter:
        return Counter(
            zip(*(map(normalize, table[name].to_pylist()) for name in result.columns))
        )

    expected_table = run_sql(data_dir, statement)
    assert sorted(result.columns) == sorted(expected_table.column_names)
    actual = to_multiset(result.toArrow())
    expected = to_multiset(expected_table)
    assert (
        actual == expected
    ), f"surplus: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"
