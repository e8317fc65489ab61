"""Tests that landing bounds partition size regardless of source partitioning. The change log is synthetic."""

import pytest
from pyspark.sql import functions as F

from changequay import LandedFiles, LandingOptions, land_batch, read_landed
from changequay.execution import session_settings, get_conf_bytes
from changequay.model import RECORD_SCHEMA
from changequay.operators import landing
from changequay.plans.cli import discover_jobs
from tests.helpers import (
    bag,
    make_change,
    read_csv_files,
    make_df,
    noon_ms,
    make_record,
)

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
RECORDS_PER_CORE = 200


def assert_caches_small_partitions(spark, job, input_dir, monkeypatch):
    """Assert that ``job`` caches no partition over half a core's share of a log whose per-core size exceeds the advisory size."""
    cores = spark.sparkContext.defaultParallelism
    tables = ["shipments", "devices"]
    log_records = [
        make_record(make_change(tables[n % 2], {"id": n}, ms=noon_ms(13)), n)
        for n in range(RECORDS_PER_CORE * cores)
    ]
    declared_columns = [(table, "id", "long", True) for table in tables]
    inputs = {
        "change_log": make_df(spark, log_records, RECORD_SCHEMA),
        "table_registry": make_df(spark, zip(tables), "table_name string"),
        "declared_columns": make_df(
            spark,
            declared_columns,
            "table_name string, column_name string, data_type string, is_required boolean",
        ),
    }
    for name, df in inputs.items():
        df.coalesce(1).write.parquet(f"{input_dir}/{name}.parquet")

    partition_row_counts = []
    original_key_counts = landing._key_counts

    def spy_on_key_counts(batch_df):
        partition_row_counts.extend(
            row["count"]
            for row in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_key_counts(batch_df)

    monkeypatch.setattr(landing, "_key_counts", spy_on_key_counts)
    settings = {
        ADVISORY_PARTITION_SIZE_KEY: "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.shuffle.partitions": str(3 * cores),
    }
    with session_settings(spark, settings):
        job(spark, str(input_dir))
    assert sum(partition_row_counts) >= len(log_records)
    assert max(partition_row_counts) <= RECORDS_PER_CORE / 2


@pytest.mark.parametrize(
    "job",
    [
        "land_under_session_zones",
        "resume_under_new_job_id",
        "backfill_new_table",
        "land_by_source_schema",
        "land_change_log",
        "land_in_caller_zone",
        "land_with_quarantine",
        "verify_landing_against_log",
        "redrive_bad_timestamps",
        "rerun_with_nothing_new",
        "land_declared_schema",
        "land_lossless_text",
        "land_nested_payload",
        "reland_date_range",
    ],
)
def test_job_lands_backlog_in_small_partitions(spark, tmp_path, monkeypatch, job):
    assert_caches_small_partitions(spark, discover_jobs()[job], tmp_path, monkeypatch)


def test_duplicates_in_one_source_partition_are_spread_across_tasks_and_all_land(
    spark, tmp_path
):
    duplicates_df = spark.range(4_000, numPartitions=1).select(
        F.lit(make_change("parcels", {"id": 1})).alias("value")
    )
    with session_settings(
        spark,
        {
            ADVISORY_PARTITION_SIZE_KEY: "1b",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        },
    ):
        land_batch(duplicates_df, f"{tmp_path}/job", LandingOptions(["parcels"]))
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1b"
    assert len(read_csv_files(tmp_path)) == 8
    assert bag(
        read_landed(spark, LandedFiles(str(tmp_path)), {"id": "long"}).select("id")
    ) == {(1,): 4_000}


@pytest.mark.parametrize(
    ("text", "n_bytes"), [("7", 7), ("7b", 7), ("32k", 32 << 10), ("2GB", 2 << 30)]
)
def test_get_conf_bytes_parses_size_strings(spark, text, n_bytes):
    with session_settings(spark, {ADVISORY_PARTITION_SIZE_KEY: text}):
        assert get_conf_bytes(spark, ADVISORY_PARTITION_SIZE_KEY) == n_bytes
