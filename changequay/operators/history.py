"""Row history operators: SCD Type 2 periods, column changes, full row images and sequence violations.

The input comes from ``get_distinct_versions``. A row may have any number of versions; see ``sequences``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import column, struct_of
from changequay.functions.text import format_audit_value
from changequay.functions.times import utc_date
from changequay.model import DATE, LSN, OP, SOURCE_MS, TABLE
from changequay.operators.messages import is_delete
from changequay.operators.sequences import (
    RunningAggregate,
    count_after,
    first_after,
    last_before,
    min_after,
    with_running_aggregates,
)
from changequay.operators.versions import (
    ARRIVAL_MS,
    ROW_KEY,
    VERSION_KEY,
    VERSION_ORDER,
    Exports,
    is_exported,
    union_exports,
)
from changequay.workspace import checkpoint

UNCHANGED = "__unchanged__"
"""Placeholder that the source sends for a large value that an update did not modify."""


def _with_running_over_versions(
    versions: DataFrame, **columns: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        checkpoint(versions), ROW_KEY, VERSION_ORDER, **columns
    )


def _deduplicate_exports(exports: Exports) -> Exports:
    return {table: export.dropDuplicates(["id"]) for table, export in exports.items()}


def build_scd2_periods(
    versions: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table with one row per period in which a row's ``tracked_columns`` were unchanged.

    A period ends at the next change to those columns or at a delete; the current period is open-ended.
    """
    state = F.struct(
        is_delete().alias("is_delete"), struct_of(tracked_columns).alias("values")
    )
    versions = versions.select(*VERSION_KEY, state.alias("state"))
    with_previous = _with_running_over_versions(
        versions, previous=last_before(F.col("state")), n_later=count_after()
    )
    state_changes = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("previous"))
    ).drop("previous")
    period_end = F.col("end")
    return (
        _with_running_over_versions(
            state_changes, end=first_after(F.struct(SOURCE_MS, "n_later"))
        )
        .filter(~F.col("state.is_delete"))
        .select(
            *ROW_KEY,
            F.col(SOURCE_MS).alias("valid_from_ms"),
            F.col(LSN).alias("from_lsn"),
            "state.values.*",
            period_end[SOURCE_MS].alias("valid_to_ms"),
            period_end.isNull().alias("is_current"),
            (F.col("n_later") - F.coalesce(period_end["n_later"], F.lit(-1))).alias(
                "n_versions"
            ),
        )
    )


def get_column_changes(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per version and changed column, with the old and new values as strings.

    First versions, deletes and versions directly after a delete are skipped, as there is nothing to compare.
    """
    formatted_values = F.array(
        *(
            format_audit_value(column(name), versions.schema[name].dataType)
            for name in columns
        )
    )
    formatted_versions = versions.select(
        *VERSION_KEY, F.when(~is_delete(), formatted_values).alias("new_value")
    )
    with_previous = _with_running_over_versions(
        formatted_versions, previous=last_before(F.struct("new_value"))
    ).select(
        *VERSION_KEY,
        F.lit(list(columns)).alias("column_name"),
        F.col("previous.new_value").alias("old_value"),
        "new_value",
    )
    pairs = with_previous.select(
        *VERSION_KEY, F.inline(F.arrays_zip("column_name", "old_value", "new_value"))
    )
    return pairs.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def fill_row_images(
    versions: DataFrame,
    exports: Exports,
    columns: Sequence[str],
    elided: Collection[str] = (),
) -> DataFrame:
    """Forward-fill the values that the source omitted from each version, using the row's previous state.

    Deletes have all ``columns`` filled; other versions have only the ``elided`` columns that hold
    ``UNCHANGED`` filled. The table's export provides a row's state before its first version.
    """
    # Wrapping in a struct distinguishes an explicit null, which overwrites the old value, from an omitted value.
    sent_values = {}
    for name in columns:
        is_sent = ~is_delete()
        if name in elided:
            is_sent &= is_exported() | ~column(name).eqNullSafe(UNCHANGED)
        sent_values[name] = F.when(is_sent, F.struct(column(name).alias("value")))
    timeline = union_exports(
        versions.select(*VERSION_KEY, OP, *map(column, columns)),
        _deduplicate_exports(exports),
    )
    prior_aggs = {
        f"prior_{n}": last_before(value) for n, value in enumerate(sent_values.values())
    }
    filled = (
        F.coalesce(sent_values[name], prior)["value"].alias(name)
        for name, prior in zip(columns, prior_aggs)
    )
    return (
        _with_running_over_versions(timeline, **prior_aggs)
        .filter(~is_exported())
        .select(*VERSION_KEY, OP, *filled)
    )


def find_sequence_violations(versions: DataFrame, exports: Exports) -> DataFrame:
    """Find versions that indicate a lost change: creates of existing rows, or updates and deletes of missing rows."""
    timeline = union_exports(
        versions.select(*VERSION_KEY, OP), _deduplicate_exports(exports)
    )
    op = F.col(OP)
    existed = F.coalesce("existed", F.lit(False))
    violation = (
        F.when((op == "c") & existed, "create_of_existing")
        .when((op == "u") & ~existed, "update_of_missing")
        .when((op == "d") & ~existed, "delete_of_missing")
    )
    flagged = _with_running_over_versions(
        timeline, existed=last_before(~is_delete())
    ).select(*VERSION_KEY, violation.alias("fault"))
    return flagged.filter(F.col("fault").isNotNull())


def find_out_of_order_versions(versions: DataFrame) -> DataFrame:
    """Find versions that arrived after a later version of their row, with the lag behind the earliest such arrival."""
    arrivals = versions.select(*VERSION_KEY, F.col(ARRIVAL_MS).alias("arrival_ms"))
    return (
        _with_running_over_versions(
            arrivals, overtaken_ms=min_after(F.col("arrival_ms"))
        )
        .select(
            *arrivals.columns,
            (F.col("arrival_ms") - F.col("overtaken_ms")).alias("behind_ms"),
        )
        .filter(F.col("behind_ms") > 0)
    )


def compute_daily_net_changes(versions: DataFrame) -> DataFrame:
    """Compute one net insert, update or delete per row and UTC day, omitting rows created and deleted that day."""
    sort_key = struct_of(VERSION_ORDER)
    existed_before = ~F.coalesce(F.min_by(OP, sort_key).isin("c", "r"), F.lit(False))
    exists_after = ~is_delete(F.max_by(OP, sort_key))
    net_op = (
        F.when(existed_before & exists_after, "update")
        .when(exists_after, "insert")
        .when(existed_before, "delete")
    )
    return (
        versions.groupBy(*ROW_KEY, utc_date(F.col(SOURCE_MS)).alias(DATE))
        .agg(
            net_op.alias("net_op"),
            F.count("*").alias("n_versions"),
            F.max_by(LSN, sort_key).alias("last_lsn"),
        )
        .filter(F.col("net_op").isNotNull())
    )


def join_as_of(
    facts: DataFrame,
    foreign_key: str,
    versions: DataFrame,
    export: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Join each version in ``facts`` to the referenced row's ``columns`` as of the fact's source time.

    ``versions`` and ``export`` belong to the referenced table. ``matched`` gives the origin of the
    values: ``version``, ``extract``, ``deleted`` or ``none``. Facts and versions are sorted into one
    timeline per referenced row, so each fact is paired with at most one version.
    """
    values = struct_of(columns).alias("values")
    history = union_exports(
        versions.select(*VERSION_KEY, OP, *map(column, columns)),
        _deduplicate_exports({"export": export}),
    )
    match_type = (
        F.when(is_exported(), "extract")
        .when(is_delete(), "deleted")
        .otherwise("version")
    )
    state = F.struct(
        match_type.alias("matched"), F.when(~is_delete(), values).alias("values")
    )
    states = history.select(
        F.col("id").alias("target"), *VERSION_ORDER, state.alias("state")
    )
    keyed_facts = facts.select(
        column(foreign_key).alias("target"),
        *VERSION_ORDER,
        TABLE,
        "id",
        struct_of(facts.columns).alias("fact"),
    )
    timeline = checkpoint(states.unionByName(keyed_facts, allowMissingColumns=True))

    # State rows have a null table here, so they sort before facts from the same millisecond.
    has_join_key = F.col("target").isNotNull()
    order_by = (SOURCE_MS, TABLE, LSN, "id")
    with_state = with_running_aggregates(
        timeline.filter(has_join_key),
        ["target"],
        order_by,
        found=last_before(F.col("state")),
    )
    return (
        with_state.unionByName(timeline.filter(~has_join_key), allowMissingColumns=True)
        .filter(F.col("fact").isNotNull())
        .select(
            "fact.*",
            F.coalesce("found.matched", F.lit("none")).alias("matched"),
            "found.values.*",
        )
    )
