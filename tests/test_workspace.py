"""Tests for workspace folders, size limits and physical query plans."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from changequay import LandedFiles, workspace
from changequay.execution import collect_bounded, session_settings
from changequay.operators.messages import parse_changes
from changequay.plans.estimates import forecast_topic_volume
from changequay.plans.inputs import Inputs
from changequay.sources.landed import scan_lines
from tests.helpers import write_files


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def make_fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_workspace_uses_configured_checkpoint_dir():
    spark = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://host/shared/"})
    assert workspace.new_folder(spark, "rows").startswith(
        "hdfs://host/shared/changequay/rows-"
    )


def test_cluster_workspace_does_not_fall_back_to_local_folder():
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))


def test_ownership_check_accepts_only_paths_from_current_run(spark):
    folder = workspace.new_folder(spark, "rows")
    workspace.require_owned_path(f"{folder}/inner")
    for unowned_path in (
        workspace.get_shared_folder(spark),
        f"{folder}-2",
        f"{folder}/../other",
    ):
        with pytest.raises(ValueError, match="did not create"):
            workspace.require_owned_path(unowned_path)


@pytest.mark.parametrize(
    ("n_rows", "join"), [(10, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of, n_rows, join):
    with session_settings(
        spark,
        {
            workspace.BROADCAST_LIMIT: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert join in plan_of(
            spark.range(5_000).join(
                workspace.prepare_join_lookup(spark.range(n_rows)), "id"
            )
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "tables", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 tables"):
        collect_bounded(spark.range(4), "tables", limit=3)


def test_settings_are_restored_after_an_error(spark):
    settings = {"spark.sql.shuffle.partitions": "1", "changequay.unset": "x"}
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_downstream_filters_do_not_reparse_messages(spark, odd_tables, plan_of):
    parsed_df = parse_changes(
        Inputs(spark, odd_tables).log(), keys={"id": "long", "__op": "string"}
    )
    filtered_df = parsed_df.filter((F.col("id") > 1) & (F.col("__op") != "d"))
    assert plan_of(filtered_df).count("from_json") == plan_of(parsed_df).count(
        "from_json"
    )


def test_scan_pushes_down_time_filter_and_prunes_columns(spark, odd_tables, plan_of):
    plan = plan_of(forecast_topic_volume(spark, odd_tables), "formatted")
    assert "ReadSchema: struct<topic:string,kafka_ts:timestamp>" in plan
    assert "GreaterThanOrEqual(kafka_ts" in plan


def test_landed_lines_are_read_in_one_scan_without_shuffle_or_arrow(
    spark, tmp_path, plan_of
):
    base_path = write_files(
        tmp_path, {"job1/tableName=parcels/dt=2025-03-03/a.csv": "id\n1\n"}
    )
    plan = plan_of(scan_lines(spark, LandedFiles(base_path)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Arrow")) == (
        1,
        0,
        0,
    )
