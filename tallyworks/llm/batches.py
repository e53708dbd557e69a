"""Helpers for processing text with NumPy in size-bounded slices and aggregating counts across partitions."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20

BATCH_BYTES = 4 * SLICE_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed overhead added to each row's size, which also caps the number of rows per slice.
_ROW_BYTES = 64
_CELLS = [f"cell_{index}" for index in range(16)]


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size to `BATCH_BYTES`, unless the session already configures one.

    Each task holds several off-heap copies of its batch, and by default a text batch can reach
    64 MB. The setting persists for the session and does not affect query plans or results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` over a string or binary array. An oversized value gets its own slice."""
    end_offsets = np.cumsum(_estimate_row_bytes(values))
    start, consumed_bytes = 0, 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, consumed_bytes + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop
        consumed_bytes = end_offsets[stop - 1]


def sliced(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices based on the byte size of ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def iter_shards(
    batches: Iterable[pa.RecordBatch],
    column: str,
    shard_bytes: int,
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive batch slices into shards of about ``shard_bytes``, regardless of the input batch size.

    Slices are read lazily, so each shard must be consumed before advancing to the next.
    """
    consumed_bytes = 0

    def assign_shard(batch: pa.RecordBatch) -> int:
        nonlocal consumed_bytes
        start_offset, consumed_bytes = consumed_bytes, consumed_bytes + int(
            _estimate_row_bytes(batch[column]).sum()
        )
        return start_offset // shard_bytes

    return (
        shard
        for _, shard in groupby(
            sliced(batches, column, min(slice_bytes, shard_bytes)), assign_shard
        )
    )


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str, column: str
) -> Column:
    """Apply ``batch_fn`` to slices of a text column in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(return_type)
    def map_slices_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return map_slices_udf(sanitize_text(column))


def aggregate_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``count_fn`` returns for each slice of the ``text`` column.

    Counts are pre-aggregated per partition and merged in a shuffle, so the driver collects exactly
    one vector regardless of the number of partitions.
    """
    n_rows = -(-size // len(_CELLS))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_rows, len(_CELLS)))
        for batch in sliced(batches, "text"):
            counts.ravel()[:size] += count_fn(batch)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(counts[nonzero_rows].T)],
            ["line", *_CELLS],
        )

    partial_df = df.mapInArrow(
        count_partition,
        ", ".join(["line long", *(f"{column} double" for column in _CELLS)]),
    )
    row_indices, *count_columns = (
        partial_df.groupBy("line").sum(*_CELLS).toArrow().columns
    )
    counts = np.zeros((n_rows, len(_CELLS)))
    counts[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in count_columns]
    )
    return counts.ravel()[:size]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Segments may be empty but must cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the segments ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_BYTES
