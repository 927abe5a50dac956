"""Arrow and NumPy helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

Built = TypeVar("Built")

BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Process texts in slices small enough for intermediate arrays to roughly fit in the CPU cache.
SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 256

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    The executor and its Python worker hold several off-heap copies of each batch. At Spark's
    default of 64 MB, that is hundreds of megabytes for each task that reads long texts.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large_type else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slice_bounds(
    values: pa.Array, n_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of about ``n_bytes`` each. Individual values are never split."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // n_bytes)) + 1
    return pairwise([0, *split_points.tolist(), len(values)])


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices that hold about ``n_bytes`` of ``column`` each."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch[column], n_bytes):
            yield batch.slice(start, stop - start)


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(text, lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    n_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func``, which returns one value per text, in slices. Nulls are treated as empty."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        ranges = iter_slice_bounds(texts, n_bytes)
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in ranges])

    return arrow_udf(apply_to_slices, result_type)(null_to_empty(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data no larger than a typical model.
    """
    broadcast = spark.sparkContext.broadcast({"settings": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["settings"])
        return cache["built"]

    return get_or_create
