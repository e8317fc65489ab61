"""Tests that compare every built-in job that has an exact result with its reference SQL."""

import pytest

from changequay.plans import sql
from changequay.plans.cli import discover_jobs
from tests.helpers import assert_matches_sql

JOBS = discover_jobs()


@pytest.mark.parametrize("job", sql.list_job_names())
def test_job_matches_reference_sql_on_edge_cases(spark, odd_tables, job):
    assert_matches_sql(
        JOBS[job](spark, odd_tables), odd_tables, sql.load_statement(job)
    )


@pytest.mark.parametrize(
    "job",
    [
        "land_change_log",
        "land_lossless_text",
        "capture_malformed_json",
        "infer_table_schemas",
        "propose_declared_columns",
        "read_landed_table",
        "reconcile_landed_with_source",
        "row_history",
        "message_balance",
        "run_backlog",
    ],
)
def test_job_matches_reference_sql_on_sample_tables(spark, small_tables, job):
    assert_matches_sql(
        JOBS[job](spark, small_tables), small_tables, sql.load_statement(job)
    )


@pytest.mark.parametrize(
    "job",
    [
        "land_with_quarantine",
        "fan_in_topics",
        "rerun_with_nothing_new",
        "extract_table_changes",
        "append_table_as_csv",
        "split_corrupt_rows",
        "load_typed_tables",
        "expire_old_dates",
        "row_history",
        "daily_live_rows",
        "change_count_rollup",
        "registry_coverage",
        "stream_maintained_totals",
        "stream_new_landed_files",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_tables, job):
    assert_matches_sql(
        JOBS[job](spark, empty_tables), empty_tables, sql.load_statement(job)
    )
