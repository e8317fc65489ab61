"""Jobs that connect to live Kafka brokers. They require the Spark Kafka connector and the broker addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.model import DATE, TABLE
from changequay.plans.inputs import Inputs
from changequay.plans.runs import count_landed, run_landing_job, build_landing_options
from changequay.sources.kafka import publish_records, stream_topic
from changequay.sources.layout import JobFolders, LandedFiles


def land_from_broker(
    spark: SparkSession, data_dir: str, brokers: str, folders: JobFolders
) -> DataFrame:
    """Ingest a topic's unconsumed records for the registered tables, and count the job id's rows by table and date."""
    options = build_landing_options(Inputs(spark, data_dir).registered())
    run_landing_job(stream_topic(spark, brokers, folders.topic), folders, options)
    return count_landed(spark, LandedFiles(folders.base, folders.job_id), [TABLE, DATE])


def publish_to_broker(spark: SparkSession, data_dir: str, brokers: str) -> DataFrame:
    """Publish every record in the stored log to its topic, and return record and tombstone counts per topic."""
    records = Inputs(spark, data_dir).log()
    publish_records(records, brokers)
    n_tombstones = F.count_if(F.col("value").isNull())
    return records.groupBy("topic").agg(
        F.count("*").alias("n_records"), n_tombstones.alias("n_tombstones")
    )
