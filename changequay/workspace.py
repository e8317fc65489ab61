"""Scratch space on shared storage, and helpers for checkpointing and materializing DataFrames.

Everything is written under ``spark.checkpoint.dir``, which every executor can access, so
intermediate results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changequay.functions.columns import struct_of

BROADCAST_LIMIT = "spark.changequay.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 8 * 1024 * 1024

_owned_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared scratch folder. Only local sessions fall back to a temp folder if it is unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="changequay-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, and register it as owned by this run."""
    folder = f"{get_shared_folder(spark)}/changequay/{label}-{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def require_owned_path(path: str) -> None:
    """Raise ``ValueError`` unless ``path`` is inside a folder that this run allocated with ``new_folder``.

    Every operation that discards files calls this first.
    """
    is_owned = any(
        f"{path}/".startswith(f"{folder}/") for folder in tuple(_owned_folders)
    )
    if not is_owned or ".." in path.split("/"):
        raise ValueError(
            f"refusing to discard files under {path!r}: this run did not create that folder"
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so that plans that reuse it do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder and read it back.

    Unlike a checkpoint, the result has accurate size statistics. Iterative algorithms need these,
    because size estimates multiply with every join.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed ``df`` and whether its size as JSON is within the session's ``BROADCAST_LIMIT``."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT))
    )
    observation = Observation()
    df = checkpoint(
        df.observe(
            observation,
            F.sum(F.octet_length(F.to_json(struct_of(df.columns)))).alias("bytes"),
        )
    )
    return df, (observation.get["bytes"] or 0) <= limit


def prepare_join_lookup(df: DataFrame) -> DataFrame:
    """Prepare the lookup side (one row per key) of a join whose other side may have hot keys.

    The lookup is broadcast if it fits within the session's ``BROADCAST_LIMIT``. Otherwise a shuffle join is
    used, and checkpointing makes the lookup a plain exchange, which AQE skew join handling requires.
    """
    df, can_broadcast = checkpoint_and_check_size(df)
    return F.broadcast(df) if can_broadcast else df
