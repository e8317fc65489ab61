"""Maintenance of landed files: compaction, retention and erasure."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.execution import union_all
from changequay.functions.grouping import sum_columns
from changequay.functions.times import date_literal
from changequay.model import DATE, TABLE
from changequay.operators.landed_rows import is_data_line, matches_header, with_fields
from changequay.sources.landed import list_landed, scan_lines
from changequay.sources.layout import LandedFiles
from changequay.sources.line_files import write_lines
from changequay.workspace import checkpoint, prepare_join_lookup, require_owned_path

TARGET_FILE_BYTES = 128_000_000

_CONTENT_METRICS = ("n_lines", "n_bytes", "checksum")


def compact_files(
    spark: SparkSession,
    files: LandedFiles,
    base: str,
    job_id: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact ``files`` into files of about ``file_bytes`` under a new job id in another ``base``.

    Only files with the same table, date and header are merged. Each file's lines stay contiguous and in
    order, which preserves multiline quoted fields. The output is read back and validated against the
    input. Returns each group's file counts before and after, line count and byte count.
    """
    target = replace(files, base=base, job_id=job_id)
    require_empty_target(spark, target)
    lines = _read_grouped_lines(spark, files)
    file_stats = checkpoint(_compute_file_stats(lines))
    stats_before = prepare_join_lookup(
        _compute_group_stats(file_stats, "n_files_before").filter(F.col("n_lines") > 0)
    )

    part_index = F.pmod(F.xxhash64("file_path"), F.ceil(F.col("n_bytes") / file_bytes))
    merged_path = F.format_string(
        "%s/%s/part-%s-%05d.csv",
        F.lit(job_id),
        "folder",
        F.md5("group.header"),
        part_index,
    )
    nonempty_files = (
        file_stats.filter(F.col("n_lines") > 0)
        .select("file_path", "group")
        .join(stats_before, "group")
    )
    _write_merged(
        lines,
        nonempty_files.select(
            "file_path", merged_path.alias("merged_path"), "group.header"
        ),
        base,
    )

    stats_after = checkpoint(
        _compute_group_stats(
            _compute_file_stats(_read_grouped_lines(spark, target)), "n_files_after"
        )
    )
    matched_groups = stats_before.join(stats_after, ["group", *_CONTENT_METRICS])
    if not stats_before.count() == matched_groups.count() == stats_after.count():
        raise RuntimeError(
            f"the lines compacted under {base}/{job_id} differ from the originals"
        )
    return matched_groups.select(
        "group.*", "n_files_before", "n_lines", "n_bytes", "n_files_after"
    )


def _read_grouped_lines(spark: SparkSession, files: LandedFiles) -> DataFrame:
    lines = scan_lines(spark, files).filter(F.col("header") != "")
    return lines.withColumn(
        "group", F.struct(*files.outer_levels, TABLE, DATE, "header")
    )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    text = F.when(is_data_line(), F.col("line_text"))
    return lines.groupBy("group", "file_path").agg(
        F.count(text).alias("n_lines"),
        F.sum(F.octet_length(text)).alias("n_bytes"),
        F.sum(F.crc32(text).cast("decimal(20,0)")).alias("checksum"),
    )


def _compute_group_stats(file_stats: DataFrame, count_alias: str) -> DataFrame:
    partition_path = F.regexp_extract("file_path", "(?s)/(.*)/", 1)
    folder = F.max(partition_path).alias("folder")
    return file_stats.groupBy("group").agg(
        F.count("*").alias(count_alias), *sum_columns(*_CONTENT_METRICS), folder
    )


def _write_merged(lines: DataFrame, destinations: DataFrame, base: str) -> None:
    """Write each ``merged_path`` in ``destinations``: its ``header``, then the body of each ``file_path`` in order."""
    headers = destinations.select(
        F.col("merged_path").alias("file_path"),
        F.lit(1).alias("line_no"),
        F.col("header").alias("line_text"),
    )
    bodies = lines.filter(F.col("line_no") > 1).join(
        prepare_join_lookup(destinations.drop("header")), "file_path"
    )
    bodies = bodies.select(
        F.col("merged_path").alias("file_path"),
        F.lit(2).alias("line_no"),
        "line_text",
        F.struct("file_path", "line_no").alias("origin"),
    )
    write_lines(union_all([headers.distinct(), bodies]), base, then_by=["origin"])


def with_expiry(files: DataFrame, registry: DataFrame, today: date) -> DataFrame:
    """Add ``is_expired`` to ``list_landed`` output, flagging files dated more than ``retention_days`` before ``today``.

    Files with an unregistered table, a null retention or a null date never expire. Pass the expired paths
    to ``remove_files``, or use your storage's own tooling for directories written by an earlier run.
    """
    retention = registry.select(F.col("table_name").alias(TABLE), "retention_days")
    is_expired = F.coalesce(
        F.datediff(date_literal(today), DATE) > F.col("retention_days"), F.lit(False)
    )
    return files.join(retention, TABLE, "left").select(
        *files.columns, is_expired.alias("is_expired")
    )


def erase_lines(
    spark: SparkSession,
    files: LandedFiles,
    subject_id: Column,
    ids_to_erase: DataFrame,
    into: str | None = None,
) -> DataFrame:
    """Rewrite files to remove lines whose ``subject_id`` matches an ``id`` in ``ids_to_erase``.

    Build ``subject_id`` with ``named_field``. Lines that do not match their header cannot be attributed
    to a subject and are retained. Remaining lines keep their text and order, and unaffected files are
    not rewritten. Returns ``file_path`` and ``n_removed``.

    Files can be replaced in place only in a folder that this run created. Otherwise, set ``into`` to a
    new base path, where the rewritten files are stored at the same relative paths.
    """
    if into is None:
        require_owned_path(files.base)
    else:
        require_empty_target(spark, replace(files, base=into))
    ids_to_erase = prepare_join_lookup(ids_to_erase.select("id"))
    lines = with_fields(scan_lines(spark, files)).select(
        "file_path",
        "line_no",
        "line_text",
        F.when(is_data_line() & matches_header(), subject_id).alias("id"),
    )
    lines_to_erase = lines.join(ids_to_erase, "id", "left_semi")
    affected_files = prepare_join_lookup(
        lines_to_erase.groupBy("file_path").agg(F.count("*").alias("n_removed"))
    )
    retained_lines = lines.join(affected_files, "file_path", "left_semi").join(
        ids_to_erase, "id", "left_anti"
    )
    # Checkpoint first so that a retried task cannot read a file that has since been rewritten.
    write_lines(checkpoint(retained_lines), into or files.base, replace=into is None)
    return affected_files


def require_empty_target(spark: SparkSession, target: LandedFiles) -> None:
    """Raise ``ValueError`` if ``target`` already contains landed files."""
    if not list_landed(spark, target).isEmpty():
        raise ValueError(f"{target.pattern} already holds landed files")
