"""Write and delete files by exact name, since Spark's writers generate their own file names."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from changequay import tasks
from changequay.execution import force_evaluation
from changequay.sources.filesystem import resolve_filesystem
from changequay.workspace import require_owned_path


def write_lines(
    lines: DataFrame, base: str, then_by: Sequence[str] = (), replace: bool = False
) -> None:
    """Write rows of ``file_path``, ``line_no`` and ``line_text`` to the corresponding files under ``base``.

    Spark sorts each file's lines and a task streams them out, so no file is held in memory. The ``then_by``
    columns break ties on ``line_no``. Existing files are skipped unless ``replace`` is set, which is
    allowed only in a directory created by this run.
    """
    if replace:
        require_owned_path(base)
    storage, base_path = resolve_filesystem(lines.sparkSession, base)
    sorted_lines = (
        lines.select(
            _validated_file_path(),
            "line_no",
            *then_by,
            F.col("line_text").cast("binary").alias("line"),
        )
        .repartition("file_path")
        .sortWithinPartitions("file_path", "line_no", *then_by)
        .drop(*then_by)
    )
    write_fn = partial(
        tasks.write_files, storage=storage, base=base_path, replace=replace
    )
    force_evaluation(sorted_lines.mapInArrow(write_fn, "file_path string"))


def remove_files(paths: DataFrame, base: str) -> None:
    """Delete the files listed in ``file_path``, and their immediate parent directories if left empty.

    ``base`` must be a directory created by this run. Missing files are ignored.
    """
    require_owned_path(base)
    storage, base_path = resolve_filesystem(paths.sparkSession, base)
    paths = paths.select(_validated_file_path())

    def remove_file(row: Row) -> None:
        folder, name = posixpath.split(f"{base_path}/{row.file_path}")
        for entry in storage.get_file_info(
            [f"{folder}/{name}", f"{folder}/.{name}.crc"]
        ):
            if entry.is_file:
                storage.delete_file(entry.path)

    def remove_if_empty(row: Row) -> None:
        dir_info = storage.get_file_info(f"{base_path}/{row.folder}")
        if dir_info.type == fs.FileType.Directory and not storage.get_file_info(
            fs.FileSelector(dir_info.path)
        ):
            storage.delete_dir(dir_info.path)

    paths.foreach(remove_file)
    parent_dirs = paths.select(
        F.regexp_extract("file_path", "(?s)(.*)/", 1).alias("folder")
    )
    parent_dirs.filter(F.col("folder") != "").distinct().foreach(remove_if_empty)


def _validated_file_path() -> Column:
    path = F.col("file_path")
    error = F.raise_error(F.concat(F.lit("file path leaves the base folder: "), path))
    return (
        F.when(F.concat(F.lit("/"), path, F.lit("/")).contains("/../"), error)
        .otherwise(path)
        .alias("file_path")
    )
