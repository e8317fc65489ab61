"""PyArrow-based filesystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay import tasks
from changequay.execution import force_evaluation
from changequay.functions.columns import literal

ANY_FILE_AGE = {"maxFileAge": "365000d"}
"""By default a file stream silently skips new files with modification times over a week old, e.g. after a restore."""

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READY_SUFFIX = ".ready"


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem that Spark would use for ``path``, and the path within that filesystem."""
    uri = _URI.fullmatch(path)
    fs_path = (uri["path"] or "/") if uri else path
    uri = uri or _URI.fullmatch(spark.sql("SET fs.defaultFS").first().value)
    if uri["scheme"] == "file":
        return fs.LocalFileSystem(), os.path.abspath(fs_path)
    if not fs_path.startswith("/"):
        raise ValueError(f"expected an absolute path or a URI, found {path!r}")
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    filesystem, root_path = fs.FileSystem.from_uri(
        f"{scheme}://{uri['authority'] or ''}/"
    )
    return filesystem, root_path.rstrip("/") + fs_path.rstrip("/")


def list_files(spark: SparkSession, base: str, levels: Sequence[str] = ()) -> DataFrame:
    """List the relative ``file_path`` and ``n_bytes`` of every file under ``base``, including hidden files.

    ``levels`` holds one regex per depth to select the folders to traverse. Top-level matches are
    distributed across tasks. The listing is recomputed each time the DataFrame is evaluated.
    """
    filesystem, base_path = resolve_filesystem(spark, base)
    folders = [""]
    if levels:
        entries = filesystem.get_file_info(
            fs.FileSelector(base_path, allow_not_found=True)
        )
        folders = [entry.base_name for entry in entries if not entry.is_file]
        folders = [name for name in folders if re.fullmatch(levels[0], name, re.DOTALL)]
    n_tasks = max(1, min(len(folders), spark.sparkContext.defaultParallelism))
    folders_df = spark.range(0, len(folders), 1, n_tasks).select(
        literal(folders, "array<string>")[F.col("id")]
    )
    list_fn = partial(
        tasks.list_files, storage=filesystem, base=base_path, levels=levels[1:]
    )
    return folders_df.toDF("folder").mapInArrow(
        list_fn, "file_path string, n_bytes long"
    )


def list_ready_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that ``mark_ready`` has marked complete."""
    filesystem, parent_path = resolve_filesystem(spark, parent)
    entries = filesystem.get_file_info(
        fs.FileSelector(parent_path, allow_not_found=True)
    )
    return sorted(
        entry.base_name.removesuffix(_READY_SUFFIX)
        for entry in entries
        if entry.base_name.endswith(_READY_SUFFIX)
    )


def mark_ready(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete by writing an empty marker file next to it."""
    filesystem, folder_path = resolve_filesystem(spark, folder)
    filesystem.create_dir(folder_path)
    filesystem.open_output_stream(folder_path + _READY_SUFFIX).close()


def publish_once(
    spark: SparkSession,
    staging_dir: str,
    target: str,
    write_fn: Callable[[str], object],
) -> bool:
    """Publish the files written by ``write_fn`` to ``target`` exactly once, even across failures and retries.

    ``staging_dir`` acts as the idempotency key, and each attempt writes to its own subfolder. Once an
    attempt completes, its files move to the same relative paths under ``target``, and later calls only
    finish any pending moves. Returns whether this call ran ``write_fn``.
    """
    completed_attempts = list_ready_folders(spark, staging_dir)
    attempt_dir = f"{staging_dir}/{completed_attempts[0] if completed_attempts else uuid.uuid4().hex}"
    if not completed_attempts:
        write_fn(attempt_dir)
        mark_ready(spark, attempt_dir)
    _move_files(spark, attempt_dir, target)
    return not completed_attempts


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move files in parallel across tasks, since a move on an object store requires a copy."""
    filesystem, source_path = resolve_filesystem(spark, source)
    move_fn = partial(
        tasks.move_files,
        storage=filesystem,
        source=source_path,
        target=resolve_filesystem(spark, target)[1],
    )
    files_df = list_files(spark, source).repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    try:
        force_evaluation(files_df.mapInArrow(move_fn, files_df.schema))
    except PythonException as error:
        raise OSError(
            f"cannot move the files of {source} to {target}: {error}"
        ) from error
