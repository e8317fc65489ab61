"""Read and incrementally append to Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changequay.execution import empty_dataframe
from changequay.sources.csv_folders import NO_SUCCESS_MARKER


def append_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a Parquet dataset without writing a ``_SUCCESS`` marker."""
    rows.write.mode("append").options(**NO_SUCCESS_MARKER).partitionBy(
        *partition_by
    ).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet dataset with an explicit schema. Return an empty DataFrame if the path does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_dataframe(spark, schema)
