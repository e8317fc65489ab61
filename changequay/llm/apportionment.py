"""Proportional allocation: capped fractional shares and integer apportionment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate_capped_shares(df: DataFrame, budget: Column) -> DataFrame:
    """Add ``share``, splitting ``budget`` in proportion to ``weight`` and redistributing any excess over ``cap``.

    Rows reach their caps in order of cap per unit weight (water-filling), so one sorted pass finds the final
    share per unit weight: the maximum available to any row when all preceding rows are at their caps.
    Rows with zero weight get a zero share.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("cap")).otherwise(0)
    preceding_window = Window.orderBy(F.try_divide(cap, weight), weight).rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_window = Window.partitionBy()
    remaining_budget = budget - F.zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum(weight).over(global_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    levels_df = df.withColumn("level", F.try_divide(remaining_budget, remaining_weight))
    share = F.least(cap, weight * F.zeroifnull(F.max("level").over(global_window)))
    return levels_df.withColumn("share", share.cast("double")).drop("level")


def allocate_seats(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    weight_col: str,
    total_col: str,
) -> DataFrame:
    """Add ``seats``, apportioning each group's ``total_col`` among its rows with the Sainte-Laguë method.

    Seats go to the highest quotients ``weight / (2 * seat - 1)``, with ties broken by the lowest ``id_col``.
    Rounding error is at most half a seat per row, so quotas for a slightly smaller and a slightly larger total
    give lower and upper bounds. Only the quotients between them are ranked: a few per row, whatever the total.
    """
    window = Window.partitionBy(*group_cols)

    def compute_rounded_quota(extra_seats: Column) -> Column:
        quota = F.try_divide(F.col(weight_col), F.sum(weight_col).over(window)) * (
            F.col(total_col) + extra_seats
        )
        return F.greatest(F.floor(quota + 0.5), F.lit(0))

    margin = F.count("*").over(window) / 2 + 1
    bounds_df = df.withColumns(
        {"safe": compute_rounded_quota(-margin), "reach": compute_rounded_quota(margin)}
    )
    bounds_df = bounds_df.withColumn(
        "n_open", F.col(total_col) - F.sum("safe").over(window)
    )
    candidates_df = bounds_df.withColumn(
        "seat", F.explode(F.sequence(F.col("safe") + 1, F.col("reach") + 1))
    )
    quotient = F.col(weight_col) / (2 * F.col("seat") - 1)
    is_allocated = (
        F.row_number().over(window.orderBy(quotient.desc(), id_col)) <= F.col("n_open")
    ) & (quotient > 0)
    grouped = candidates_df.withColumn("wins", is_allocated).groupBy(*df.columns)
    return grouped.agg((F.min("safe") + F.count_if("wins")).alias("seats"))
