"""Tests comparing running aggregates over keys split across partitions with a standard window per key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changequay.execution import session_settings
from changequay.operators.sequences import (
    count_after,
    first_after,
    last_before,
    min_after,
    with_running_aggregates,
)
from tests.helpers import bag, make_df


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data where half the rows share one key. Values are sparse enough that some partitions have only nulls."""
    rng = random.Random(3)
    data = [
        (
            rng.choice([0, 0, 0, None, 1, rng.randrange(500)]),
            rng.choice([None, *range(50)]),
            n,
            rng.randrange(100) if rng.random() < 0.01 else None,
        )
        for n in range(4_000)
    ]
    return make_df(spark, data, "key int, tick int, serial int, value int")


@pytest.mark.parametrize("n_partitions", ["1", "8", "40"])
def test_running_aggregates_match_standard_window(spark, rows, n_partitions):
    value = F.col("value")
    ordered_window = Window.partitionBy("key").orderBy("tick", "serial")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.select(
        "*",
        F.last(value, ignorenulls=True).over(preceding_window),
        F.first(value, ignorenulls=True).over(following_window),
        F.min(value).over(following_window),
        F.count("*").over(following_window),
    )
    aggregates = {
        "a": last_before(value),
        "b": first_after(value),
        "c": min_after(value),
        "d": count_after(),
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
        assert bag(
            with_running_aggregates(rows, ["key"], ["tick", "serial"], **aggregates)
        ) == bag(expected_df)


def test_hot_key_is_distributed_across_tasks(spark, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_running_aggregates(
            rows, ["key"], ["tick", "serial"], n_later=count_after()
        )
        result_rows = result_df.select(
            "key", "n_later", F.spark_partition_id().alias("task")
        ).collect()
    counts_by_task = bag((row.task,) for row in result_rows if row.key == 0)
    assert max(counts_by_task.values()) < counts_by_task.total() / 2
