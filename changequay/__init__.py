"""Ingest change-data-capture (CDC) feeds into partitioned tables with Spark and process the landed data."""

from changequay.operators.landing import LandingOptions, LandingReport, land_batch
from changequay.sources.file_log import append_records, read_log, stream_log
from changequay.sources.kafka import publish_records, stream_topic
from changequay.sources.landed import read_landed
from changequay.sources.layout import JobFolders, LandedFiles
from changequay.sources.registry import DeclaredSchema
from changequay.streaming.job import run_job, start_job
from changequay.streaming.sinks import JobSettings, csv_sink, message_sink

__all__ = [
    "DeclaredSchema",
    "JobFolders",
    "JobSettings",
    "LandedFiles",
    "LandingOptions",
    "LandingReport",
    "append_records",
    "csv_sink",
    "land_batch",
    "message_sink",
    "publish_records",
    "read_landed",
    "read_log",
    "run_job",
    "start_job",
    "stream_log",
    "stream_topic",
]
