"""Small helpers for running Spark jobs: sessions, settings, parallelism and bounded collects."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 500_000
CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}

Item = TypeVar("Item")
Result = TypeVar("Result")


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small result, such as table or column names. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return rows


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate a DataFrame with a no-op write to trigger its side effects."""
    df.write.format("noop").mode("append").save()


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks are scheduled."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_small_scan(df: DataFrame, partition_col: str = "value") -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_col)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run one Spark action per item on a thread pool, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a SQL size setting, such as ``64MB`` or ``32k``, in bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
