"""Running aggregates over each key's ordered rows, for data with skewed keys.

``Window.partitionBy(key)`` sends all of a key's rows to one task. This module samples the data to find hot
keys and splits each into range buckets of similar size. The window runs per bucket, and one aggregated row
per bucket propagates the running values across buckets. The result is exact regardless of the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changequay.functions.columns import column, struct_of

MAX_BUCKETS = 65_536
_SAMPLES_PER_BUCKET = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, or the following rows if ``backwards``.

    If ``aggregate`` is ``None``, the nearest non-null value is used. ``combine`` merges the result
    within a bucket with the aggregate of the preceding (or following) buckets.
    """

    value: Column
    backwards: bool = False
    aggregate: Callable[[Column], Column] | None = None
    combine: Callable[[Column, Column], Column] = F.coalesce


def last_before(value: Column) -> RunningAggregate:
    """Return the nearest preceding non-null ``value``. For a struct, this is equivalent to ``lag``."""
    return RunningAggregate(value)


def first_after(value: Column) -> RunningAggregate:
    """Return the nearest following non-null ``value``. For a struct, this is equivalent to ``lead``."""
    return RunningAggregate(value, backwards=True)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum ``value`` over all following rows."""
    return RunningAggregate(value, True, F.min, F.least)


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return RunningAggregate(
        F.lit(1),
        False,
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def count_after() -> RunningAggregate:
    """Count the following rows."""
    return replace(count_before(), backwards=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate ``columns``, partitioned by ``keys`` and sorted by ``order`` with nulls first.

    The sort key must be unique within a group, and rows with a null key are not split into buckets.
    ``rows`` is shuffled once but scanned several times, so pass a table or a checkpoint.
    """
    bucket_keys = [*keys, "_piece"]
    rows_with_sort_key = rows.withColumn("_place", struct_of(order))
    bucketed_rows = _with_bucket_id(rows_with_sort_key, keys)

    bucket_aggs = (
        bucketed_rows.filter(F.col("_is_cut"))
        .groupBy(*bucket_keys)
        .agg(*(_bucket_aggregate(spec).alias(name) for name, spec in columns.items()))
    )
    cross_bucket_aggs = bucket_aggs.select(
        *bucket_keys,
        *(
            _window_aggregate(spec, F.col(name), keys, ["_piece"]).alias(
                f"_carried_{name}"
            )
            for name, spec in columns.items()
        ),
    )
    result_cols = (
        spec.combine(
            _window_aggregate(spec, spec.value, bucket_keys, order),
            F.col(f"_carried_{name}"),
        ).alias(name)
        for name, spec in columns.items()
    )
    return bucketed_rows.join(cross_bucket_aggs, bucket_keys, "left").select(
        *map(column, rows.columns), *result_cols
    )


def _bucket_aggregate(spec: RunningAggregate) -> Column:
    """Build the partial aggregate of a whole bucket, to be propagated to the next buckets."""
    if spec.aggregate is not None:
        return spec.aggregate(spec.value)
    select_nearest = F.min_by if spec.backwards else F.max_by
    return select_nearest(spec.value, F.when(spec.value.isNotNull(), F.col("_place")))


def _window_aggregate(
    spec: RunningAggregate, value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Apply ``spec`` over a window. Lookahead reverses the sort, as Spark recomputes a shrinking frame per row."""
    window = Window.partitionBy(*keys).orderBy(
        *(map(F.desc, order) if spec.backwards else order)
    )
    agg_expr = (
        F.last(value, ignorenulls=True)
        if spec.aggregate is None
        else spec.aggregate(value)
    )
    return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))


def _with_bucket_id(rows_with_sort_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the bucket id ``_piece`` by binary search: the number of the key's boundaries at or before the row."""
    boundaries, max_boundaries = _find_bucket_boundaries(rows_with_sort_key, keys)
    bucketed_rows = rows_with_sort_key.join(
        F.broadcast(boundaries), list(keys), "left"
    ).withColumn("_piece", F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        bucket_id = F.expr(
            f"if(get(_cuts, _piece + {2**power - 1}) <= _place, _piece + {2**power}, _piece)"
        )
        bucketed_rows = bucketed_rows.withColumn("_piece", bucket_id)
    return bucketed_rows.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop("_cuts")


def _find_bucket_boundaries(
    rows_with_sort_key: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each hot key's sorted boundaries (``_cuts``, at most ``MAX_BUCKETS`` in total) and the max count per key.

    The boundaries are collected to the driver so they stay the same across later scans and task retries.
    """
    spark = rows_with_sort_key.sparkSession
    n_buckets = min(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS
    )
    fraction = min(
        1.0, n_buckets * _SAMPLES_PER_BUCKET / max(rows_with_sort_key.count(), 1)
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_place"))
    boundaries = (
        rows_with_sort_key.select(*keys, "_place")
        .sample(fraction, seed=0)
        .withColumn("is_cut", rank % _SAMPLES_PER_BUCKET == 0)
        .filter("is_cut")
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("_place")).alias("_cuts"),
            F.count("*").alias("n_cuts"),
        )
        .toArrow()
    )
    return spark.createDataFrame(boundaries.drop_columns("n_cuts")), max(
        boundaries["n_cuts"].to_pylist(), default=0
    )
