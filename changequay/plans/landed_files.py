"""Jobs that read, audit and maintain the CSV files landed by earlier runs.

The files are archived line by line in ``landed_lines``; jobs that need physical files restore them first. Jobs
with a ``base`` parameter can read an existing directory tree instead, and never modify it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.execution import repartition_small_scan
from changequay.functions.json_values import top_level_values
from changequay.model import DATE, OP, SOURCE_MS, TABLE, TABLE_KEY
from changequay.operators import landed_audit, landed_rows, landed_upkeep
from changequay.operators.encoding import encode_landed_lines
from changequay.operators.landed_repair import repair_landed_files
from changequay.operators.landed_rows import named_field
from changequay.operators.log_audit import with_rank_in_key
from changequay.operators.messages import decode_value, is_delete, with_json_fields
from changequay.operators.typed_tables import (
    compute_column_counts,
    load_tables,
    split_valid_and_corrupt_lines,
)
from changequay.operators.versions import get_latest_versions, parse_raw_versions
from changequay.plans.inputs import FIRST_DAY, Inputs
from changequay.sources.file_log import append_in_key_order, read_log
from changequay.sources.landed import with_file_metadata, list_landed, scan_lines
from changequay.sources.layout import LandedFiles
from changequay.sources.line_files import remove_files, write_lines
from changequay.streaming.landed_loader import loader_job
from changequay.workspace import checkpoint, new_folder

_EVENT_KEYS = {TABLE_KEY: "string", OP: "string", SOURCE_MS: "long"}


def _restore_files(inputs: Inputs, archive_table: str = "landed_lines") -> str:
    base = new_folder(inputs.spark, "landed")
    write_lines(inputs.table(archive_table), base)
    return base


def read_landed_table(
    spark: SparkSession, data_dir: str, table: str = "accounts"
) -> DataFrame:
    """Read a landed table by column position across all job ids, and return the rows that match its declared schema."""
    inputs = Inputs(spark, data_dir)
    lines = scan_lines(spark, LandedFiles(_restore_files(inputs), table=table))
    valid_rows, _ = landed_rows.split_corrupt(
        landed_rows.parse_rows_by_position(lines, inputs.declared()[table].columns)
    )
    return valid_rows


def split_corrupt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each declared table's valid rows and corrupt lines separately, and return the corrupt lines."""
    inputs = Inputs(spark, data_dir)
    files = LandedFiles(_restore_files(inputs))
    return split_valid_and_corrupt_lines(
        spark, files, inputs.declared(), new_folder(spark, "sorted-out")
    )


def read_across_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed payments into a single schema, allowing for files with missing or extra columns."""
    lines = scan_lines(
        spark, LandedFiles(_restore_files(Inputs(spark, data_dir)), table="payments")
    )
    columns = {
        OP: "string",
        SOURCE_MS: "long",
        "account_id": "long",
        "amount_cents": "long",
        "bank_ref": "string",
        "channel": "string",
        "currency": "string",
        "id": "long",
        "shipment_id": "long",
        "stage": "string",
    }
    return landed_rows.parse_rows_by_header(lines, columns, keep=[DATE])


def scan_landed_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 2, 24),
    last: date = date(2025, 2, 26),
) -> DataFrame:
    """Count shipment changes by day, operation and status, reading only the partitions in the date range."""
    files = LandedFiles(
        _restore_files(Inputs(spark, data_dir)), table="shipments", dates=(first, last)
    )
    return (
        landed_rows.parse_rows_by_header(
            scan_lines(spark, files), {OP: "string", "status": "string", "id": "long"}
        )
        .groupBy(DATE, OP, "status")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    )


def header_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each declared table's headers, showing where reading by position would misalign columns."""
    inputs = Inputs(spark, data_dir)
    return landed_audit.detect_header_drift(
        inputs.table("landed_lines"), inputs.declared()
    )


def landed_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landed files by job id, table and date, including leftovers from failed writes."""
    return landed_audit.summarize_folders(Inputs(spark, data_dir).table("landed_lines"))


def find_replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files written by replayed batches, and pair each with its original."""
    return landed_audit.find_duplicate_files(
        repartition_small_scan(Inputs(spark, data_dir).table("landed_lines"), "line_no")
    )


def compact_landed_files(
    spark: SparkSession, data_dir: str, base: str | None = None, into: str | None = None
) -> DataFrame:
    """Compact small files from all job ids into one tree, and count files, lines and bytes per partition and header."""
    files = LandedFiles(base or _restore_files(Inputs(spark, data_dir)))
    return landed_upkeep.compact_files(
        spark, files, into or new_folder(spark, "landed"), "compacted"
    )


def list_expired_files(
    spark: SparkSession, data_dir: str, base: str | None = None, today: date = FIRST_DAY
) -> DataFrame:
    """List the files past their table's retention period, for deletion by external storage tooling."""
    inputs = Inputs(spark, data_dir)
    file_listing = list_landed(spark, LandedFiles(base or _restore_files(inputs)))
    files_with_expiry = landed_upkeep.with_expiry(
        file_listing, inputs.table("table_registry"), today
    )
    return files_with_expiry.filter("is_expired").drop("is_expired")


def expire_old_dates(
    spark: SparkSession, data_dir: str, today: date = FIRST_DAY
) -> DataFrame:
    """Delete date partitions past their table's retention period, and report counts per partition before and after."""
    inputs = Inputs(spark, data_dir)
    files = LandedFiles(_restore_files(inputs))
    file_listing = checkpoint(
        landed_upkeep.with_expiry(
            list_landed(spark, files), inputs.table("table_registry"), today
        )
    )
    remove_files(file_listing.filter("is_expired"), files.base)

    counts_before = file_listing.groupBy(TABLE, DATE, "is_expired").agg(
        F.count("*").alias("n_files_before")
    )
    counts_after = (
        landed_audit.summarize_files(scan_lines(spark, files))
        .groupBy(F.struct(TABLE, DATE).alias("folder"))
        .agg(
            F.count("*").alias("n_files_after"), F.sum("n_lines").alias("n_lines_after")
        )
    )
    return (
        counts_before.join(
            counts_after, F.struct(TABLE, DATE) == F.col("folder"), "left"
        )
        .drop("folder")
        .fillna(0)
    )


def purge_deleted_accounts(
    spark: SparkSession, data_dir: str, base: str | None = None, into: str | None = None
) -> DataFrame:
    """Purge all landed rows for accounts deleted at the source, and list the rewritten files."""
    inputs = Inputs(spark, data_dir)
    files = LandedFiles(base or _restore_files(inputs))
    deleted_accounts = get_latest_versions(
        parse_raw_versions(inputs.records(), ["accounts"])
    ).filter(is_delete())
    is_account = F.col(TABLE) == "accounts"
    account_id = F.when(is_account, named_field("id", "long")).otherwise(
        named_field("account_id", "long")
    )
    rewritten_files = landed_upkeep.erase_lines(
        spark, files, account_id, deleted_accounts, into
    )
    file_stats = landed_audit.summarize_files(
        scan_lines(spark, LandedFiles(into or files.base))
    )
    return file_stats.join(rewritten_files, "file_path").select(
        "file_path", "n_removed", F.col("n_lines").alias("n_kept")
    )


def repair_landing_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair recently landed files to match the log, and count each partition's original, removed and final lines."""
    inputs = Inputs(spark, data_dir)
    return repair_landed_files(
        inputs.records(),
        _restore_files(inputs, "recent_landed_lines"),
        inputs.registered(),
    )


def replay_landed_as_feed(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish the landed history as a keyed, ordered feed, and return its records with a per-key sequence number."""
    inputs = Inputs(spark, data_dir)
    log_path = new_folder(spark, "log")
    lines = scan_lines(spark, LandedFiles(base or _restore_files(inputs)))
    events = encode_landed_lines(lines, inputs.declared()).withColumn(
        "topic", F.lit("cdc_archive")
    )
    append_in_key_order(events, log_path, [SOURCE_MS, "file_path", "line_no"])

    values = F.map_values(top_level_values(spark, F.col("value")))
    published = with_json_fields(
        decode_value(with_rank_in_key(read_log(spark, log_path)), "kafka_key", "seq"),
        _EVENT_KEYS,
    )
    return published.withColumn(
        "types", F.transform(values, F.schema_of_variant)
    ).select(
        F.col("kafka_key").cast("string").alias("key_text"),
        "seq",
        "value",
        *_EVENT_KEYS,
        F.size("types").alias("n_keys"),
        F.size(F.filter("types", lambda type_name: type_name == "VOID")).alias(
            "n_nulls"
        ),
        F.size(F.filter("types", lambda type_name: type_name == "STRING")).alias(
            "n_strings"
        ),
    )


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each declared table into Parquet, register it as the view ``landed_<table>``, and profile its columns."""
    inputs = Inputs(spark, data_dir)
    views = load_tables(
        with_file_metadata(inputs.table("landed_lines")),
        inputs.declared(),
        new_folder(spark, "typed"),
    )
    loaded_tables = {
        table: spark.table(view).drop(DATE) for table, view in views.items()
    }
    return compute_column_counts(loaded_tables, inputs.table("declared_columns"))


def current_rows_from_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the current state of the payments table using only its landed change files."""
    lines = with_file_metadata(
        Inputs(spark, data_dir).table("landed_lines"), "payments"
    )
    long_columns = dict.fromkeys(("shipment_id", "account_id", "amount_cents"), "long")
    return landed_rows.get_current_rows(
        lines, {**long_columns, "currency": "string", "stage": "string"}
    )


def reconcile_landed_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that differ between the landed files and the source extract, a sign of lost changes."""
    inputs = Inputs(spark, data_dir)
    columns = {
        "active": "boolean",
        "balance": "double",
        "email": "string",
        "name": "string",
        "parent_id": "long",
        "tier": "string",
    }
    landed_accounts = landed_rows.get_current_rows(
        with_file_metadata(inputs.table("landed_lines"), "accounts"), columns
    )
    return landed_rows.reconcile(
        landed_accounts, inputs.export("accounts"), list(columns)
    )


def stream_new_landed_files(
    spark: SparkSession, data_dir: str, first_later_job: str = "job_20250225"
) -> DataFrame:
    """Incrementally load two file deliveries from the landing folder, and count the rows and files loaded per run."""
    archive = Inputs(spark, data_dir).table("landed_lines")
    files = LandedFiles(new_folder(spark, "landed"))
    loader_path = new_folder(spark, "loader")
    in_first_delivery = F.substring_index("file_path", "/", 1) < first_later_job
    for run_no, delivery in enumerate(
        (archive.filter(in_first_delivery), archive.filter(~in_first_delivery)), start=1
    ):
        write_lines(delivery, files.base)
        loader = loader_job(spark, files, loader_path, run_no)
        loader.run()
    count_aggs = F.count("*").alias("n_rows"), F.count_distinct("file_path").alias(
        "n_files"
    )
    return (
        loader.read().groupBy("run_no", TABLE, DATE, named_field(OP)).agg(*count_aggs)
    )
