"""A CLI sink that archives raw messages for the configured tables. Also serves as an example for custom sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.functions.columns import literal
from changequay.model import TABLE, TABLE_KEY
from changequay.sources.csv_folders import rebalance_for_write
from changequay.sources.parquet_folders import append_parquet, read_parquet
from changequay.streaming.sinks import JobSettings

_SETTINGS_FIELDS = ("source", "topic", "job_id", "data_folder", "checkpoint_folder")
_SETTINGS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in _SETTINGS_FIELDS), "tables array<string>"]
)


def archive_messages(messages: DataFrame, batch_id: int, settings: JobSettings) -> None:
    """Append the job settings and the configured tables' raw messages under the job's output path."""
    folders = settings.folders
    tables = sorted(set(settings.options.tables))
    job_config = dict(
        zip(
            _SETTINGS_FIELDS,
            (
                settings.source,
                folders.topic,
                folders.job_id,
                folders.output,
                folders.checkpoint,
            ),
        )
    )
    settings_row = literal(
        [{**job_config, "tables": tables}], f"array<struct<{_SETTINGS_SCHEMA}>>"
    )
    append_parquet(
        messages.sparkSession.range(0, 1, 1, 1).select(F.inline(settings_row)),
        f"{folders.output}/settings",
    )

    job_cols = (F.lit(job_config[name]).alias(name) for name in ("topic", "job_id"))
    filtered_df = messages.filter(F.col(TABLE_KEY).isin(tables)).select(
        "*", *job_cols, F.col(TABLE_KEY).alias(TABLE)
    )
    append_parquet(
        rebalance_for_write(filtered_df, [TABLE]), f"{folders.output}/messages", [TABLE]
    )


def build_archive_report(spark: SparkSession, base: str) -> DataFrame:
    """Report the paths and archived message and character counts per job and configured table under ``base``."""
    settings = read_parquet(spark, f"{base}/*/settings", _SETTINGS_SCHEMA)
    configured_tables = settings.select(
        "topic", F.explode("tables").alias(TABLE), *_SETTINGS_FIELDS[2:]
    ).distinct()
    schema = f"value string, {TABLE_KEY} string, topic string, job_id string"
    archive_counts = (
        read_parquet(spark, f"{base}/*/messages/{TABLE}=*", schema)
        .groupBy("topic", F.col(TABLE_KEY).alias(TABLE), "job_id")
        .agg(
            F.count("*").alias("n_messages"), F.sum(F.length("value")).alias("n_chars")
        )
    )
    return configured_tables.join(
        archive_counts, ["topic", TABLE, "job_id"], "left"
    ).fillna(0)
