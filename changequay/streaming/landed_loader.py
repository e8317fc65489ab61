"""Incrementally load a landing directory as a stream."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from changequay.operators.landed_rows import (
    FOLDER_COLUMNS,
    matches_header,
    split_data_lines,
)
from changequay.sources.landed import stream_lines
from changequay.sources.layout import LandedFiles
from changequay.streaming.job import StreamJob
from changequay.streaming.state import append_job


def loader_job(
    spark: SparkSession, files: LandedFiles, job_dir: str, run_no: int
) -> StreamJob:
    """Build a job that appends rows from unprocessed landed files exactly once, tagged with ``run_no``.

    All source tables share one output table: each row stores its header's ``names`` and its own ``fields``,
    which can be read with ``named_field``. Lines that do not match their header are skipped.
    """
    valid_df = split_data_lines(
        stream_lines(spark, files, f"{job_dir}/visible-copies")
    ).filter(matches_header())
    output_df = valid_df.select(
        F.lit(run_no).alias("run_no"),
        "file_path",
        "line_no",
        *FOLDER_COLUMNS,
        "names",
        "fields",
    )
    return append_job(output_df, job_dir)
