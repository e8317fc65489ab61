"""Repair damaged landed files by reconciling them with the change log.

Landed lines have no log sequence number, so they are matched to changes by *signature*: table, date,
operation, source time and id. A signature is *mismatched* if its line and change counts differ. Its correct
lines cannot be identified, so all its lines are quarantined and all its changes are replayed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.execution import session_settings, union_all
from changequay.functions.columns import evaluate_once
from changequay.functions.csv_fields import cast_field
from changequay.functions.grouping import sum_columns
from changequay.functions.text import normalize_csv_text, escape_line_breaks
from changequay.model import DATE, OP, SOURCE_MS, TABLE
from changequay.operators.joins import KeyBitmap, Lookup
from changequay.operators.landed_rows import (
    FOLDER_COLUMNS,
    field_called,
    is_data_line,
    matches_header,
    with_fields,
)
from changequay.operators.landing import LandingOptions, land_batch
from changequay.operators.messages import parse_changes
from changequay.sources.landed import scan_lines
from changequay.sources.layout import LandedFiles
from changequay.sources.line_files import write_lines
from changequay.sources.parquet_folders import append_parquet
from changequay.workspace import require_owned_path, materialize

QUARANTINE = "quarantined-lines"
"""Parquet folder for quarantined lines, relative to the base path."""

_SIGNATURE_COLUMNS = {OP: "string", SOURCE_MS: "long", "id": "long"}
# By default a task reads at most 32 files, however small, so much of its time goes to task overhead.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "512k"}


def repair_landed_files(
    records: DataFrame, base: str, tables: Collection[str], job_id: str = "repair"
) -> DataFrame:
    """Repair the partitions of ``tables`` across all job ids under ``base``, which this run must have created.

    Lines with a mismatched signature, and lines that do not match their header, move to ``QUARANTINE``. Only
    the affected files are rewritten. Changes with a mismatched signature are replayed under ``job_id``. The
    result is validated against the log, and a failed call is safe to retry. Returns the data line counts
    ``n_before``, ``n_quarantined`` and ``n_after`` per job id, table and date.
    """
    require_owned_path(base)
    spark = records.sparkSession
    changes = materialize(
        parse_changes(records, tables, _SIGNATURE_COLUMNS).select(
            _build_signature(*map(F.col, _SIGNATURE_COLUMNS)), "value"
        ),
        "changes",
    )
    # Materialize so that a retried task cannot read a file that has since been rewritten.
    with session_settings(spark, _SMALL_FILES_CONF):
        original_lines = materialize(
            _read_lines_with_signatures(spark, base, tables), "landed-lines"
        )
    mismatches = Lookup.of(_find_mismatched_signatures(changes, original_lines))
    # Prefilter so that only lines and changes that may have a mismatched signature are shuffled.
    bitmap = KeyBitmap.of(mismatches.table, "signature")
    (candidate_lines, valid_lines), (candidate_changes, _) = bitmap.split(
        original_lines
    ), bitmap.split(changes)

    is_invalid = is_data_line() & (
        F.col("signature").isNull() | F.col("surplus").isNotNull()
    )
    flagged = mismatches.join_to(
        materialize(candidate_lines, "doubtful-lines"), "signature", "left"
    )
    flagged = materialize(
        flagged.withColumn("is_bad", is_invalid).drop("signature", "surplus"),
        "judged-lines",
    )
    invalid_lines = flagged.filter("is_bad").drop("is_bad")
    if not invalid_lines.isEmpty():
        append_parquet(invalid_lines, f"{base}/{QUARANTINE}")
        affected_files = Lookup.of(invalid_lines.select("file_path").distinct())
        retained_lines = union_all([valid_lines, flagged.filter(~F.col("is_bad"))])
        write_lines(
            affected_files.join_to(retained_lines, "file_path", "semi"),
            base,
            replace=True,
        )
    options = LandingOptions(
        tables,
        typed_columns=dict.fromkeys(tables, _SIGNATURE_COLUMNS),
        single_line=True,
    )
    changes_to_replay = mismatches.join_to(
        materialize(candidate_changes, "doubtful-changes"), "signature", "semi"
    )
    land_batch(changes_to_replay.select("value"), f"{base}/{job_id}", options)

    with session_settings(spark, _SMALL_FILES_CONF):
        repaired_lines = _read_lines_with_signatures(spark, base, tables).filter(
            is_data_line()
        )
        repaired_lines = materialize(
            repaired_lines.select(*FOLDER_COLUMNS, "signature"), "repaired-lines"
        )
    if mismatch := _find_mismatched_signatures(changes, repaired_lines).first():
        raise RuntimeError(
            f"the files under {base} still differ from the log, for one in {mismatch.signature}"
        )
    stages = {
        "n_before": original_lines.filter(is_data_line()),
        "n_quarantined": invalid_lines,
        "n_after": repaired_lines,
    }
    counts = union_all(
        lines.select(*FOLDER_COLUMNS, F.lit(1).alias(name))
        for name, lines in stages.items()
    )
    return counts.groupBy(*FOLDER_COLUMNS).agg(*sum_columns(*stages))


def _build_signature(op: Column, source_ms: Column, row_id: Column) -> Column:
    """Build the signature as a struct so that null fields compare equal."""
    op = escape_line_breaks(normalize_csv_text(op))
    return F.struct(
        TABLE, DATE, op.alias(OP), source_ms.alias(SOURCE_MS), row_id.alias("id")
    ).alias("signature")


def _read_lines_with_signatures(
    spark: SparkSession, base: str, tables: Collection[str]
) -> DataFrame:
    """Read all lines of files that have a header, adding a ``signature`` to data lines that match it."""
    lines = scan_lines(spark, LandedFiles(base))
    lines = with_fields(
        lines.filter(F.col(TABLE).isin(*tables) & (F.col("header") != ""))
    )
    # Casting references each raw value several times, so look the fields up in the header once beforehand.
    raw_fields = F.when(
        is_data_line() & matches_header(),
        F.struct(*(field_called(name).alias(name) for name in _SIGNATURE_COLUMNS)),
    )
    lines = lines.withColumn("texts", evaluate_once(raw_fields))
    typed_fields = (
        cast_field(F.col("texts")[name], type_name)
        for name, type_name in _SIGNATURE_COLUMNS.items()
    )
    signature = F.when(F.col("texts").isNotNull(), _build_signature(*typed_fields))
    return lines.select(
        "file_path",
        "line_no",
        "line_text",
        *FOLDER_COLUMNS,
        signature.alias("signature"),
    )


def _find_mismatched_signatures(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each ``signature`` with a nonzero ``surplus`` (line count minus change count)."""
    deltas = (
        lines.select("signature", F.lit(1).alias("surplus"))
        .dropna()
        .union(changes.select("signature", F.lit(-1)))
    )
    return (
        deltas.groupBy("signature")
        .agg(*sum_columns("surplus"))
        .filter(F.col("surplus") != 0)
    )
