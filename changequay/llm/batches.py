"""Helpers for running NumPy and Arrow kernels over text columns in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 6 << 20
SLICE_BYTES = 1 << 20


def limit_arrow_batches(spark: SparkSession, n_bytes: int = BATCH_BYTES) -> None:
    """Limit Arrow batches sent to Python to about ``n_bytes``, unless the session already sets a limit.

    By default Spark sends 10,000 documents per batch, and both the JVM and Python keep off-heap buffers of
    that size. The setting is read at execution time, so it is not restored.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, spark.conf.get(conf_key, str(n_bytes)))


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each slice has at most ``n_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // n_bytes
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def map_column(
    kernel: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_cols: Column,
    n_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to arrays of ``text`` and ``extra_cols`` as an Arrow UDF, producing one value per row."""

    def apply_kernel(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays), n_bytes
        ):
            yield kernel(*batch.columns)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    fields = text.alias("text"), *(
        col.alias(f"argument{i}") for i, col in enumerate(extra_cols)
    )
    return F.arrow_udf(apply_kernel, result_type)(F.struct(*fields))


def map_rows(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema
) -> DataFrame:
    """Map each slice of ``df`` to any number of output rows. ``kernel`` returns a dict of columns keyed by name."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(kernel(batch)) for batch in slice_batches(batches)
        ),
        schema,
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from ``values`` and ``offsets``, which has one more entry than the number of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any of the ``keys`` changes value."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start
