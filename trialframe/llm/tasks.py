"""Helpers for NumPy code inside Spark tasks: size-bounded batches, ragged arrays and per-worker singletons.

A ragged array is a flat array of values plus offsets in ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Built = TypeVar("Built")

MEGABYTE = 1 << 20


class WorkerSingleton(Generic[Built]):
    """An object built lazily, once per Python worker, from broadcast arguments, which must be of bounded size."""

    def __init__(self, spark: SparkSession, build: Callable[..., Built], *args: object):
        # Unlike a plain broadcast, cloudpickle also serializes this package's classes, which executors cannot import.
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(partial(build, *args))}
        )

    def get(self) -> Built:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Convert row sizes to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    indices = np.repeat(starts - bounds[:-1], sizes)
    indices += np.arange(bounds[-1])
    return indices


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def pack_ragged_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, which Spark transfers much faster than an array column."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def unpack_ragged_array(
    column: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and bounds. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each with a total size below ``limit`` plus one row."""
    slice_bounds = [
        *find_run_starts(sizes_to_bounds(sizes)[:-1] // limit).tolist(),
        len(sizes),
    ]
    return (slice(*endpoints) for endpoints in pairwise(slice_bounds))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``limit`` bytes of ``column`` each, to bound derived array sizes."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine small batches until each has at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.concat_batches(buffer)


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = MEGABYTE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on about ``limit`` bytes of its first (text) column at a time."""

    def apply(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), limit)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in (texts, *other_columns)))
                for row_slice in slices
            ]
        )

    return arrow_udf(apply, return_type)
