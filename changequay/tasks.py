"""Executor-side Python functions that process Arrow batches partitioned by Spark.

This module is pickled by value with each job, so executors need PyArrow but not this package.
"""

from __future__ import annotations

import io
import json
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_MAX_CONCURRENT_FILES = 8
_MAX_HEADER_LINES = 10_000
_QUOTED_FIELD = re.compile(rb'"(?:[^"\\]|\\.)*"', re.DOTALL)
_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "n_bytes": pa.int64()})


def first_of_each(
    batches: Batches, keys: Sequence[str], order: str | None = None
) -> Batches:
    """Deduplicate each batch on ``keys``, keeping the first row, or the row with the lowest ``order`` if given."""
    for batch in batches:
        batch = batch.sort_by(order) if order else batch
        indexed = pa.Table.from_batches([batch.select(keys)]).append_column(
            "__row", [np.arange(batch.num_rows)]
        )
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("__row", "min")]
        )
        yield batch.take(first_indices["__row_min"].combine_chunks())


def replace_rows(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep the lowest-``rank`` ``row`` per id in a state bucket, and emit ``before`` and ``after`` for changed ids."""
    before = json.loads(state.get[0]) if state.exists else {}
    after = dict(before)
    for pdf in arrivals:
        for row_id, *candidate in zip(map(str, pdf["id"]), pdf["rank"], pdf["row"]):
            after[row_id] = min(candidate, after.get(row_id, candidate))
    if changed_ids := [
        row_id for row_id in after if after[row_id] != before.get(row_id)
    ]:
        state.update((json.dumps(after),))
        images = [
            (before.get(row_id, [None, None])[1], after[row_id][1])
            for row_id in changed_ids
        ]
        yield pd.DataFrame(images, columns=["before", "after"])


def list_files(
    batches: Batches, storage: fs.FileSystem, base: str, levels: Sequence[str]
) -> Batches:
    """List the ``file_path`` and ``n_bytes`` of the files under each ``folder``. Paths are relative to ``base``.

    ``levels`` holds one regular expression per depth. Only matching subfolders are traversed.
    """

    def walk(folder: str, patterns: Sequence[str]) -> Batches:
        entries = storage.get_file_info(
            fs.FileSelector(folder, recursive=not patterns, allow_not_found=True)
        )
        for entry in entries if patterns else ():
            if not entry.is_file and re.fullmatch(
                patterns[0], entry.base_name, re.DOTALL
            ):
                yield from walk(entry.path, patterns[1:])
        if not patterns and (files := [entry for entry in entries if entry.is_file]):
            paths = [entry.path.removeprefix(base).lstrip("/") for entry in files]
            yield pa.record_batch(
                [paths, [entry.size for entry in files]], _LISTING_SCHEMA
            )

    for batch in batches:
        for folder in batch["folder"].to_pylist():
            yield from walk(f"{base}/{folder}".rstrip("/"), levels)


def move_files(
    batches: Batches, storage: fs.FileSystem, source: str, target: str
) -> Batches:
    """Move each ``file_path`` from ``source`` to ``target``, skipping files already moved by an earlier attempt."""

    def move(path: str) -> None:
        if (
            storage.get_file_info(f"{source}/{path}").is_file
            or not storage.get_file_info(f"{target}/{path}").is_file
        ):
            storage.create_dir(posixpath.dirname(f"{target}/{path}"))
            storage.move(f"{source}/{path}", f"{target}/{path}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        for batch in batches:
            list(pool.map(move, batch["file_path"].to_pylist()))
            yield batch


def copy_files(
    batches: Batches,
    source: tuple[fs.FileSystem, str],
    target: tuple[fs.FileSystem, str],
) -> Batches:
    """Copy each ``file_path`` under ``source`` to its ``copy_path`` under ``target``, skipping existing files."""
    (src_fs, src_base), (dst_fs, dst_base) = source, target
    for batch in batches:
        for row in batch.to_pylist():
            if not dst_fs.get_file_info(
                dst_path := f"{dst_base}/{row['copy_path']}"
            ).is_file:
                dst_fs.create_dir(posixpath.dirname(dst_path))
                temp_path = (
                    f"{posixpath.dirname(dst_path)}/.{uuid.uuid4().hex}.unfinished"
                )
                src_path = f"{src_base}/{row['file_path']}"
                fs.copy_files(
                    src_path,
                    temp_path,
                    source_filesystem=src_fs,
                    destination_filesystem=dst_fs,
                )
                dst_fs.move(temp_path, dst_path)
        yield batch


def read_headers(batches: Batches, storage: fs.FileSystem, base: str) -> Batches:
    """Add the ``header`` of each ``file_path``: its first CSV record, or its first line if a quote is unterminated."""

    def read_header(path: str) -> bytes:
        with io.BufferedReader(
            storage.open_input_stream(f"{base}/{path}", compression=None)
        ) as stream:
            lines = [unparsed := stream.readline()]
            while b'"' in _QUOTED_FIELD.sub(b"", unparsed):
                if len(lines) > _MAX_HEADER_LINES or not (line := stream.readline()):
                    return lines[0].removesuffix(b"\n")
                lines.append(line)
                unparsed = b'"' + line
            return b"".join(lines).removesuffix(b"\n")

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        for batch in batches:
            headers = list(pool.map(read_header, batch["file_path"].to_pylist()))
            yield batch.append_column("header", pa.array(headers, pa.binary()))


def line_blocks(batches: Batches, storage: fs.FileSystem, base: str) -> Batches:
    """Group consecutive lines of a text scan into blocks, and attach the file's header to each block.

    The input has ``split``, formatted as ``<first byte>:<percent-encoded path under base>``, and ``line``.
    The output has ``split``, ``header``, ``first_line_no`` and ``lines``. No block is larger than a batch.
    """
    for split, chunks in groupby(
        _split_batches_by_key(batches, "split"), key=itemgetter(0)
    ):
        byte_offset, path = split.split(":", 1)
        # Each line is at least one byte, so numbering from the byte offset keeps lines ordered across splits.
        line_no = 1 if byte_offset == "0" else int(byte_offset) + 2
        header = (
            None
            if line_no == 1
            else _read_first_line(storage, f"{base}/{unquote(path)}")
        )
        for _, chunk in chunks:
            lines = chunk["line"]
            if header is None:
                header = lines[0].as_py()
            yield pa.record_batch(
                {
                    "split": chunk["split"].slice(0, 1),
                    "header": pa.array([header], lines.type),
                    "first_line_no": [line_no],
                    "lines": pa.ListArray.from_arrays([0, len(lines)], lines),
                }
            )
            line_no += len(lines)


def write_files(
    batches: Batches, storage: fs.FileSystem, base: str, replace: bool
) -> Batches:
    """Stream rows of ``file_path``, ``line_no`` and ``line`` to files. The input must be sorted by the first two.

    Each file is written to a temporary path and renamed when complete, so task retries are safe. A file
    whose first line is missing gets an empty header. Yields the ``file_path`` of each file written.
    """
    for path, chunks in groupby(
        _split_batches_by_key(batches, "file_path"), key=itemgetter(0)
    ):
        if not replace and storage.get_file_info(f"{base}/{path}").is_file:
            continue
        folder, name = posixpath.split(f"{base}/{path}")
        temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
        storage.create_dir(folder)
        with storage.open_output_stream(temp_path, compression=None) as output:
            for i, (_, chunk) in enumerate(chunks):
                if i == 0 and chunk["line_no"][0].as_py() > 1:
                    output.write(b"\n")
                output.write(b"\n".join(chunk["line"].to_pylist()) + b"\n")
        _invalidate_checksum(storage, f"{folder}/.{name}.crc")
        storage.move(temp_path, f"{folder}/{name}")
        yield chunk.select(["file_path"]).slice(0, 1)


def _invalidate_checksum(storage: fs.FileSystem, path: str) -> None:
    """Truncate a local Hadoop checksum file. Hadoop ignores an empty checksum but fails on a stale one."""
    if storage.type_name == "local" and storage.get_file_info(path).is_file:
        storage.open_output_stream(path).close()


def _split_batches_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches wherever the ``key`` column changes, yielding each key value with its slice."""
    for batch in batches:
        encoded = pc.run_end_encode(batch[key])
        ends = encoded.run_ends.to_pylist()
        for value, start, end in zip(encoded.values.to_pylist(), [0, *ends], ends):
            yield value, batch.slice(start, end - start)


def _read_first_line(storage: fs.FileSystem, path: str) -> bytes:
    with io.BufferedReader(storage.open_input_stream(path, compression=None)) as stream:
        return stream.readline().removesuffix(b"\n")
