"""Reconcile and repair landed data: fix source timestamps, backfill tables and rebuild date partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import evaluate_once
from changequay.functions.grouping import sum_columns
from changequay.functions.json_values import (
    json_type,
    top_level_values,
    extract_wide_number_texts,
    with_json_value,
)
from changequay.functions.text import normalize_csv_text
from changequay.functions.times import date_literal, local_date
from changequay.model import DATE, MAX_EPOCH_MS, OP, SOURCE_MS, TABLE
from changequay.operators.landing import LandingOptions, LandingReport, land_batch
from changequay.operators.messages import arrival_ms, parse_changes, message_text
from changequay.sources.landed import list_landed, read_landed
from changequay.sources.layout import JobFolders, LandedFiles
from changequay.sources.line_files import remove_files
from changequay.workspace import checkpoint, require_owned_path


def reconcile_with_log(
    records: DataFrame, base: str, options: LandingOptions
) -> DataFrame:
    """Compare the changes in ``records`` with the rows landed under all job ids in ``base``, per table and date.

    Rows are matched on operation, source timestamp and id, and duplicates are counted. A lost file therefore
    appears in ``n_missing`` and a replayed batch in ``n_surplus``, even if the two cancel out in the totals.
    """
    keys = {OP: "string", SOURCE_MS: "long", "id": "long"}
    files = LandedFiles(base, outer_levels=options.outer_levels)
    changes = parse_changes(records, options.tables, keys).withColumn(
        DATE, local_date(F.col(SOURCE_MS), options.time_zone)
    )
    landed = read_landed(records.sparkSession, files, keys, options.lossless)

    def with_counts(rows: DataFrame, n_sent: int, n_landed: int) -> DataFrame:
        counts = F.lit(n_sent).alias("n_sent"), F.lit(n_landed).alias("n_landed")
        return rows.select(
            TABLE,
            DATE,
            normalize_csv_text(F.col(OP)).alias(OP),
            SOURCE_MS,
            "id",
            *counts,
        )

    count_diff = F.col("n_sent") - F.col("n_landed")
    return (
        with_counts(changes, 1, 0)
        .union(with_counts(landed, 0, 1))
        .groupBy(TABLE, DATE, *keys)
        .agg(*sum_columns("n_sent", "n_landed"))
        .withColumns(
            {
                "n_missing": F.greatest(count_diff, F.lit(0)),
                "n_surplus": F.greatest(-count_diff, F.lit(0)),
            }
        )
        .groupBy(TABLE, DATE)
        .agg(*sum_columns("n_sent", "n_landed", "n_missing", "n_surplus"))
    )


def repair_source_timestamps(rejected: DataFrame) -> DataFrame:
    """Rewrite ``__source_ts_ms`` in records rejected for a bad timestamp, recording the applied rule in ``repair``.

    Quoted digits (``text``) are parsed, a ``fraction`` is rounded down, and ``micros`` and ``nanos`` are
    truncated to milliseconds. Any other value falls back to the broker ``arrival`` time.
    """
    raw_ts = F.col("__sent")
    ts_text = F.col("__sent").cast("string")
    ts_type = F.col("__kind")
    floored_ts = F.floor(raw_ts.try_cast("decimal(38,24)"))
    rules = {
        "text": F.when((ts_type == "string") & ts_text.rlike(r"\A\d{1,13}\z"), ts_text),
        "fraction": F.when(
            (ts_type == "fraction") & floored_ts.between(0, MAX_EPOCH_MS), floored_ts
        ),
        "micros": F.when(
            (ts_type == "integer") & ts_text.rlike(r"\A\d{16}\z"), ts_text.substr(1, 13)
        ),
        "nanos": F.when(
            (ts_type == "integer") & ts_text.rlike(r"\A\d{19}\z"), ts_text.substr(1, 13)
        ),
        "arrival": arrival_ms(),
    }
    candidates = (
        F.when(
            ms.isNotNull(),
            F.struct(F.lit(rule).alias("rule"), ms.cast("long").alias("ms")),
        )
        for rule, ms in rules.items()
    )
    spark = rejected.sparkSession
    repaired = F.col("__repaired")
    return (
        rejected.withColumn(
            "__sent", top_level_values(spark, message_text())[SOURCE_MS]
        )
        .withColumn(
            "__kind",
            json_type(
                F.schema_of_variant(raw_ts),
                extract_wide_number_texts(message_text())[SOURCE_MS],
            ),
        )
        .withColumn("__repaired", evaluate_once(F.coalesce(*candidates)))
        .withColumn(
            "value",
            with_json_value(spark, message_text(), SOURCE_MS, repaired["ms"]).cast(
                "binary"
            ),
        )
        .select(*rejected.columns, repaired["rule"].alias("repair"))
    )


def backfill_tables(
    consumed_records: DataFrame, output: str, options: LandingOptions
) -> LandingReport:
    """Backfill newly registered tables from records consumed by earlier runs, without using a checkpoint."""
    return land_batch(
        parse_changes(consumed_records, options.tables).select("value"), output, options
    )


def land_dates(
    records: DataFrame,
    output: str,
    options: LandingOptions,
    start_date: date,
    end_date: date,
) -> LandingReport:
    """Append changes with a source date from ``start_date`` to ``end_date`` inclusive, regardless of arrival time."""
    source_date = local_date(F.col(SOURCE_MS), options.time_zone)
    changes = parse_changes(records, options.tables).filter(
        source_date.between(date_literal(start_date), date_literal(end_date))
    )
    return land_batch(changes.select("value"), output, options)


def overwrite_date_partitions(
    records: DataFrame,
    folders: JobFolders,
    options: LandingOptions,
    start_date: date,
    end_date: date,
) -> LandingReport:
    """Rebuild the registered tables' partitions from ``start_date`` to ``end_date`` under a path this run created.

    Old files are deleted only after the new ones are fully written, so a failure loses no data and is
    safe to retry. For any other path, use ``land_dates`` with a new job id.
    """
    require_owned_path(folders.base)
    files_in_range = LandedFiles(
        folders.base,
        folders.job_id,
        dates=(start_date, end_date),
        outer_levels=options.outer_levels,
    )
    old_files = list_landed(records.sparkSession, files_in_range)
    old_files = checkpoint(old_files.filter(F.col(TABLE).isin(*options.tables)))
    report = land_dates(records, folders.output, options, start_date, end_date)
    remove_files(old_files, folders.base)
    return report
