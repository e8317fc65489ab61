"""Read landed CSV files, resolving columns from each file's own header.

The schema is inferred per batch, so files of the same table can have different columns. Spark's CSV
reader alone would map them all by position and put values in the wrong columns.

``read_landed`` returns parsed rows, whose quoted fields may span lines. ``scan_lines``, ``stream_lines``
and ``with_file_metadata`` return physical lines with the ``LINE_COLUMNS``, for files that may be corrupt.
In their output, ``names`` holds the parsed ``header`` fields, and ``line_no`` starts at 1 for the header
and increases through the file. It has gaps where a large file is split across tasks.

Spark's readers skip hidden files, whose names start with ``_`` or ``.``. These files are copied to
the shared folder under a visible name and read from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay import tasks
from changequay.execution import (
    collect_bounded,
    force_evaluation,
    empty_dataframe,
    repartition_small_scan,
)
from changequay.functions.columns import ColumnTypes, evaluate_once, build_struct_type
from changequay.functions.csv_fields import parse_header, cast_field
from changequay.functions.text import percent_decode
from changequay.model import DATE, SOURCE_MS, TABLE
from changequay.sources.csv_folders import csv_reader
from changequay.sources.filesystem import ANY_FILE_AGE, list_files, resolve_filesystem
from changequay.sources.layout import (
    LandedFiles,
    parse_partition_values,
    is_landed,
    table_folder,
)
from changequay.workspace import prepare_join_lookup, new_folder

LINE_COLUMNS = (
    "file_path",
    "line_no",
    "line_text",
    "job_id",
    TABLE,
    DATE,
    "header",
    "names",
)

_CSV_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv", "lineSep": "\n"}
_FILE_URI_COL = "_metadata.file_path"
_BLOCK_START_COL = "_metadata.file_block_start"
_FILE_SIZE_COL = "_metadata.file_size"
_COPY_PREFIX = "changequay-visible-copy-"
_HIDDEN_NAME = r"/(\.[^/]*|_[^/=]*)\z"

MAX_WHOLE_FILE_BYTES = 32 << 20


def read_landed(
    spark: SparkSession,
    files: LandedFiles,
    columns: ColumnTypes,
    lossless: bool = False,
    with_header: bool = False,
) -> DataFrame:
    """Read landed rows with ``job_id``, the partition columns and the requested ``columns``.

    A column is null if it is missing from the file or cannot be cast to the requested type. ``with_header``
    adds the ``header`` of each row's file. A lightweight first pass finds the column positions in each file.
    """
    metadata_cols = [
        "job_id",
        *files.outer_levels,
        TABLE,
        DATE,
        *(["header"] if with_header else []),
    ]
    positions = F.array(
        *(
            F.array_position("names", name).cast("int") - 1
            for name in (SOURCE_MS, *columns)
        )
    )
    headers = _read_file_headers(spark, files).withColumns(
        {"width": F.size("names"), "places": positions}
    )
    headers = prepare_join_lookup(
        headers.select("file_path", *metadata_cols, "width", "places")
    )
    layouts = headers.select(
        "width", "places", _is_hidden().alias("is_hidden")
    ).distinct()
    layouts = collect_bounded(layouts, "different headers")
    if not layouts:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in build_struct_type(columns)
        )
        return headers.select(*metadata_cols, *null_cols)

    max_width = max(layout.width for layout in layouts)
    required_positions = {pos for layout in layouts for pos in layout.places}
    source_ms, *raw_cols = (
        F.get("fields", F.col("places")[i]) for i in range(len(columns) + 1)
    )
    is_header = source_ms.eqNullSafe(SOURCE_MS)
    typed_cols = (
        cast_field(raw, dtype).alias(name)
        for raw, (name, dtype) in zip(raw_cols, columns.items())
    )
    patterns = _build_glob_patterns(
        files, headers, any(layout.is_hidden for layout in layouts)
    )
    rows = _read_fields_by_position(
        spark, patterns, max_width, required_positions, lossless
    ).withColumn("file_path", _file_path(files))
    return (
        rows.join(headers, "file_path")
        .filter(~is_header)
        .select(*metadata_cols, *typed_cols)
    )


def list_landed(spark: SparkSession, files: LandedFiles) -> DataFrame:
    """List the ``file_path`` and partition values of the selected files without opening them."""
    return _with_partition_values(
        _list_landed_paths(spark, files).select("file_path"), files.outer_levels
    )


def scan_lines(
    spark: SparkSession,
    files: LandedFiles,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all physical lines of the selected files, including headers and empty lines, in one pass without a shuffle.

    Files up to ``max_whole_file_bytes`` are split into lines by a column expression. Larger files are read
    in input splits and their lines are numbered in Python; that step is planned only if such a file exists.
    """
    listing = _list_landed_paths(spark, files)
    has_hidden, largest_file_bytes = listing.agg(
        F.bool_or(_is_hidden()), F.zeroifnull(F.max("n_bytes"))
    ).first()
    patterns = _build_glob_patterns(files, listing, has_hidden)
    is_small = F.col(_FILE_SIZE_COL) <= max_whole_file_bytes
    lines = _explode_whole_files(
        _load_text(spark, patterns, wholetext=True).filter(is_small), files
    )
    if largest_file_bytes > max_whole_file_bytes:
        lines = lines.union(
            _number_split_lines(_load_text(spark, patterns).filter(~is_small), files)
        )
    return lines


def stream_lines(
    spark: SparkSession, files: LandedFiles, staging_dir: str
) -> DataFrame:
    """Stream the same output as ``scan_lines``, picking up new files regardless of their modification time.

    ``staging_dir`` holds copies of hidden files. It must be dedicated to this stream and stable across runs.
    """
    _copy_hidden_files(_list_landed_paths(spark, files), files.base, staging_dir)
    reader = spark.readStream.options(**_CSV_FILES, **ANY_FILE_AGE)
    visible_df, staged_df = (
        reader.text(source.pattern)
        for source in (files, replace(files, base=staging_dir))
    )
    return _number_split_lines(
        visible_df.select("value", "_metadata").union(
            staged_df.select("value", "_metadata")
        ),
        files,
    )


def with_file_metadata(lines: DataFrame, table: str | None = None) -> DataFrame:
    """Add file metadata to archived ``file_path``, ``line_no`` and ``line_text`` rows to match ``scan_lines``.

    Orphan files from failed writes and files without a first line are excluded.
    """
    if table is not None:
        lines = lines.filter(F.col("file_path").contains(f"/{table_folder(table)}/"))
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_path", F.col("line_text").alias("header")
    )
    return (
        repartition_small_scan(lines, "line_no")
        .join(prepare_join_lookup(_with_header_metadata(headers)), "file_path")
        .select(*LINE_COLUMNS)
    )


def _list_landed_paths(spark: SparkSession, files: LandedFiles) -> DataFrame:
    return list_files(spark, files.base, files.levels).filter(
        is_landed(F.col("file_path"), files.outer_levels)
    )


def _is_hidden() -> Column:
    return F.col("file_path").rlike(_HIDDEN_NAME)


def _build_glob_patterns(
    files: LandedFiles, listing: DataFrame, has_hidden: bool
) -> list[str]:
    """Return glob patterns covering all selected files, staging copies of any hidden ones."""
    if not has_hidden:
        return [files.pattern]
    staging_dir = new_folder(listing.sparkSession, "visible-copies")
    _copy_hidden_files(listing, files.base, staging_dir)
    return [files.pattern, replace(files, base=staging_dir).pattern]


def _copy_hidden_files(listing: DataFrame, base: str, staging_dir: str) -> None:
    spark = listing.sparkSession
    copy_path = F.regexp_replace("file_path", _HIDDEN_NAME, f"/{_COPY_PREFIX}$1").alias(
        "copy_path"
    )
    hidden_files = repartition_small_scan(
        listing.filter(_is_hidden()).select("file_path", copy_path), "file_path"
    )
    copy_fn = partial(
        tasks.copy_files,
        source=resolve_filesystem(spark, base),
        target=resolve_filesystem(spark, staging_dir),
    )
    force_evaluation(hidden_files.mapInArrow(copy_fn, hidden_files.schema))


def _encoded_path(files: LandedFiles) -> Column:
    """Return a scanned file's percent-encoded path relative to the base. A staged copy maps to its original."""
    return F.replace(
        files.below_base(F.col(_FILE_URI_COL)), F.lit(f"/{_COPY_PREFIX}"), F.lit("/")
    )


def _file_path(files: LandedFiles) -> Column:
    path = _encoded_path(files)
    return F.when(F.col(_FILE_URI_COL).contains("%"), percent_decode(path)).otherwise(
        path
    )


def _explode_whole_files(text_df: DataFrame, files: LandedFiles) -> DataFrame:
    content = F.col("value")
    # Splitting would replace invalid UTF-8, so round-trip such files through ISO-8859-1 to preserve every byte.
    byte_lines = F.split(F.decode(content.cast("binary"), "ISO-8859-1"), "\n")
    lines = F.when(F.is_valid_utf8(content), F.split(content, "\n")).otherwise(
        F.transform(
            byte_lines, lambda line: F.encode(line, "ISO-8859-1").cast("string")
        )
    )
    is_terminated = (
        (content.endswith("\n") | (content == "")).cast("int").alias("is_ended")
    )
    split_df = text_df.select(
        _file_path(files).alias("file_path"),
        is_terminated,
        evaluate_once(lines).alias("lines"),
    )
    split_df = split_df.withColumns(
        {"header": F.col("lines")[0], "n_lines": F.size("lines") - F.col("is_ended")}
    )
    enriched_df = _with_header_metadata(split_df, files.outer_levels)
    # Wrap the metadata in a generator so it is evaluated once per file instead of once per line.
    file_metadata = F.inline(F.array(F.struct(*enriched_df.drop("lines").columns)))
    return (
        enriched_df.select("lines", file_metadata)
        .select("*", F.posexplode("lines").alias("place", "line_text"))
        .filter(F.col("place") < F.col("n_lines"))
        .withColumn("line_no", F.col("place").cast("long") + 1)
        .select(*LINE_COLUMNS, *files.outer_levels)
    )


def _number_split_lines(text_df: DataFrame, files: LandedFiles) -> DataFrame:
    """Assign line numbers in the task that reads each input split, since only that task knows the line order."""
    storage, base_path = resolve_filesystem(text_df.sparkSession, files.base)
    relative_path = _encoded_path(files)
    lines = text_df.filter(is_landed(relative_path, files.outer_levels)).select(
        F.concat_ws(":", _BLOCK_START_COL, relative_path).alias("split"),
        F.col("value").cast("binary").alias("line"),
    )
    blocks = lines.mapInArrow(
        partial(tasks.line_blocks, storage=storage, base=base_path),
        "split string, header binary, first_line_no long, lines array<binary>",
    )
    file_path = percent_decode(F.split("split", ":", 2)[1])
    blocks = blocks.withColumns(
        {"file_path": file_path, "header": F.col("header").cast("string")}
    )
    return (
        _with_header_metadata(blocks, files.outer_levels)
        .select("*", F.posexplode("lines").alias("place", "line"))
        .withColumns(
            {
                "line_no": F.col("first_line_no") + F.col("place"),
                "line_text": F.col("line").cast("string"),
            }
        )
        .select(*LINE_COLUMNS, *files.outer_levels)
    )


def _read_file_headers(spark: SparkSession, files: LandedFiles) -> DataFrame:
    """Return metadata for files whose header has the source timestamp column, reading only the start of each file."""
    storage, base_path = resolve_filesystem(spark, files.base)
    paths = (
        _list_landed_paths(spark, files)
        .select("file_path")
        .repartition(spark.sparkContext.defaultParallelism, "file_path")
    )
    read_fn = partial(tasks.read_headers, storage=storage, base=base_path)
    headers = paths.mapInArrow(read_fn, "file_path string, header binary")
    enriched_df = _with_header_metadata(
        headers.withColumn("header", F.col("header").cast("string")), files.outer_levels
    )
    return enriched_df.filter(F.col("header").contains(SOURCE_MS))


def _read_fields_by_position(
    spark: SparkSession,
    patterns: list[str],
    width: int,
    positions: set[int],
    lossless: bool,
) -> DataFrame:
    """Read the ``fields`` and file metadata of every row, including headers. Only ``positions`` are parsed."""
    # An extra, unread column makes the parser pad rows from narrower files instead of rejecting them.
    schema = build_struct_type({f"_c{pos}": "string" for pos in range(width + 1)})
    fields = F.array(
        *(
            F.col(f"_c{pos}") if pos in positions else F.lit(None)
            for pos in range(width)
        )
    )
    rows = csv_reader(spark, schema, lossless).options(**_CSV_FILES).csv(patterns)
    return rows.select("_metadata", fields.alias("fields"))


def _with_header_metadata(
    headers: DataFrame, outer_levels: Sequence[str] = ()
) -> DataFrame:
    return _with_partition_values(headers, outer_levels).withColumn(
        "names", parse_header(F.col("header"))
    )


def _with_partition_values(paths: DataFrame, outer_levels: Sequence[str]) -> DataFrame:
    path = F.col("file_path")
    return paths.filter(is_landed(path, outer_levels)).withColumns(
        parse_partition_values(path, outer_levels)
    )


def _load_text(
    spark: SparkSession, patterns: list[str], wholetext: bool = False
) -> DataFrame:
    """Read the selected files as text. The result is empty if no path matches, e.g. for a table that never landed."""
    reader = spark.read.options(**_CSV_FILES)
    try:
        if not wholetext:
            return reader.text(patterns)
        # The text reader can also return whole files, but takes longer to open a small file than to read it.
        files = reader.format("binaryFile").load(patterns)
        return files.select(F.col("content").cast("string").alias("value"), "_metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        metadata_schema = "file_path: string, file_size: long, file_block_start: long"
        return empty_dataframe(
            spark, f"value string, _metadata struct<{metadata_schema}>"
        )
