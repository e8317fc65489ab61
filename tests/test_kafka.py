"""Tests for the options and records passed to the Kafka connector. I/O is redirected to files, so no broker is needed."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from changequay import JobFolders, cli
from changequay.plans.brokers import land_from_broker, publish_to_broker
from tests.helpers import bag, make_change, make_df, ms_to_datetime, noon_ms, sql_rows

CONNECTOR_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def redirect_kafka_to_files(
    monkeypatch, builder_cls, configure_file_io
) -> dict[str, str]:
    """Patch the ``kafka`` format of a reader or writer to use Parquet files, and capture the options passed to it."""
    captured_options = {}
    original_format = builder_cls.format

    def patched_format(self, name):
        if name != "kafka":
            return original_format(self, name)
        self.options = lambda **options: captured_options.update(options) or self
        return configure_file_io(original_format(self, "parquet"))

    monkeypatch.setattr(builder_cls, "format", patched_format)
    return captured_options


@pytest.fixture
def read_options(spark, tmp_path, monkeypatch):
    values = [make_change("accounts", {"id": 1}).encode(), None]
    rows = [
        (b"accounts:1", value, "north", 2, offset, ms_to_datetime(noon_ms(3)), 0)
        for offset, value in enumerate(values, 40)
    ]
    make_df(spark, rows, CONNECTOR_SCHEMA).write.parquet(
        topic_path := f"{tmp_path}/topic"
    )
    return redirect_kafka_to_files(
        monkeypatch,
        DataStreamReader,
        lambda reader: reader.schema(CONNECTOR_SCHEMA).option("path", topic_path),
    )


def test_lands_topic_from_earliest_offset(spark, odd_tables, tmp_path, read_options):
    counts_df = land_from_broker(
        spark,
        odd_tables,
        "a:9092,b:9092",
        JobFolders(f"{tmp_path}/base", "north", "job1"),
    )
    assert bag(counts_df) == bag([("accounts", date(2025, 3, 3), 1)])
    expected = {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "north",
        "startingOffsets": "earliest",
    }
    assert read_options.items() >= expected.items()


def test_cli_passes_options_to_connector(spark, tmp_path, read_options):
    cli_args = [
        "--batch-size",
        "500",
        "--allow-expired",
        "--kafka-option",
        "kafka.security.protocol",
        "SSL",
    ]
    cli.main(
        [
            "SSL://a:9093,SSL://b:9093",
            "north",
            f"{tmp_path}/base",
            "job1",
            "tally",
            *cli_args,
        ]
    )
    expected = {
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "false",
        "kafka.security.protocol": "SSL",
    }
    assert read_options.items() >= expected.items()
    assert bag(spark.read.parquet(f"{tmp_path}/base/north/offsets")) == bag(
        [("north", 2, 40, 41, 2, "job1", 0)]
    )


def test_publishes_every_record_with_topic_key_and_value(
    spark, odd_tables, tmp_path, monkeypatch
):
    options = redirect_kafka_to_files(
        monkeypatch,
        DataFrameWriter,
        lambda writer: writer.option("path", f"{tmp_path}/sent"),
    )
    counts_df = publish_to_broker(spark, odd_tables, "a:9092")
    published_df = spark.read.parquet(f"{tmp_path}/sent")
    assert options == {"kafka.bootstrap.servers": "a:9092"}
    assert published_df.columns == ["topic", "key", "value"]
    assert bag(published_df) == bag(
        sql_rows(odd_tables, "SELECT topic, kafka_key, value FROM change_log")
    )
    counts_query = (
        "SELECT topic, count(*), count(*) - count(value) FROM change_log GROUP BY topic"
    )
    assert bag(counts_df) == bag(sql_rows(odd_tables, counts_query))
