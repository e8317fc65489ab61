"""The entry points that a scheduler calls."""

import pytest

from changequay import JobFolders, append_records, cli, stream_log
from changequay.plans import cli as jobs_cli
from changequay.plans import sql
from changequay.plans.runs import run_landing_job, build_landing_options
from tests.helpers import assert_matches_sql, make_change, read_csv_files, records

RECEIVED = []


def remember_tables(messages, batch_id):
    RECEIVED.extend(row["__table"] for row in messages.collect())


@pytest.fixture
def log(spark, tmp_path):
    sent = records(
        spark, make_change("parcels", {"id": 1}, ms=86_399_999), None, topic="north"
    )
    append_records(
        sent.union(records(spark, make_change("parcels", {"id": 2}), topic="south")),
        f"{tmp_path}/log",
    )
    return f"{tmp_path}/log"


def test_five_arguments_land_one_topic_under_utc_dates(log, tmp_path):
    cli.main([log, "north", f"{tmp_path}/base", "job1", "csv", "--table", "parcels"])
    [(path, content)] = read_csv_files(tmp_path / "base").items()
    assert path.startswith("job1/tableName=parcels/dt=1970-01-01/")
    assert content == b"__op,__source_ts_ms,id\nc,86399999,1\n"
    assert (tmp_path / "base/north/checkpoint/commits/0").exists()


def test_the_sink_may_name_a_function(log, tmp_path):
    cli.main([log, "north", f"{tmp_path}/base", "job1", f"{__name__}:remember_tables"])
    assert RECEIVED == ["parcels"]


def test_a_table_with_text_ids_lands_the_same_bytes_from_a_job_and_from_the_command_line(
    spark, tmp_path
):
    append_records(
        records(spark, make_change("parcels", {"id": "a1b2", "tags": "red"}, ms=5)),
        log := f"{tmp_path}/log",
    )
    cli.main([log, "main", f"{tmp_path}/one", "job1", "csv", "--table", "parcels"])
    run_landing_job(
        stream_log(spark, log),
        JobFolders(f"{tmp_path}/other", "main", "job1"),
        build_landing_options(["parcels"]),
    )
    assert (
        list(read_csv_files(tmp_path).values())
        == [b"__op,__source_ts_ms,id,tags\nc,5,a1b2,red\n"] * 2
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["", "csv", "--table", "a"], "job id"),
        (["north", "csv", "--table", "a"], "must differ from the topic"),
        (["job1", "csv"], "needs --table or --registry"),
        (["job1"], "required: sink"),
    ],
)
def test_bad_arguments_end_the_program_with_a_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["broker:9092", "north", "/raw", *arguments])
    assert complaint in capsys.readouterr().err


def test_a_ready_made_job_writes_its_result(spark, odd_tables, tmp_path):
    jobs_cli.main(["partition_skew", odd_tables, f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        odd_tables,
        sql.load_statement("partition_skew"),
    )


def test_the_help_lists_every_job_with_its_purpose(capsys):
    with pytest.raises(SystemExit):
        jobs_cli.main(["--help"])
    shown = "".join(capsys.readouterr().out.split())
    for name, job in jobs_cli.discover_jobs().items():
        assert name + "".join(job.__doc__.split()) in shown
