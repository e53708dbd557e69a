"""Binary encoding of numeric arrays, so Spark can move them without per-element processing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def pack(values: np.ndarray | pa.Array) -> bytes:
    """Downcast non-negative integers to the smallest width, byte-shuffle them (low bytes first) and compress."""
    values = np.asarray(values)
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    byte_planes = (
        values.astype(f"<u{width}", copy=False).view(np.uint8).reshape(-1, width).T
    )
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), 1
    )


def unpack(blob: pa.BinaryScalar) -> np.ndarray:
    """Decode an integer array encoded by `pack`."""
    packed = blob.as_buffer()
    width = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    return (
        np.ascontiguousarray(byte_planes.reshape(width, -1).T)
        .ravel()
        .view(f"<u{width}")
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array of the slices ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.view(np.uint8))],
    )


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and slice offsets of a binary array; the inverse of `to_binary_array`."""
    blobs = pa.chunked_array(blobs).combine_chunks().cast(pa.binary())
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(blobs) + 1, 4 * blobs.offset).astype(
        np.int64
    )
    return (
        np.frombuffer((data or b"")[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // dtype.itemsize,
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def dictionary_encode_parts(
    parts: list[pa.StringArray],
) -> tuple[pa.StringArray, list[np.ndarray]]:
    """Return a shared dictionary of words in order of first occurrence, and the dictionary codes of each part."""
    encoded = pc.dictionary_encode(
        pa.chunked_array([part for part in parts if len(part)], pa.string())
    )
    non_empty_codes = (chunk.indices.to_numpy() for chunk in encoded.chunks)
    codes = [
        next(non_empty_codes) if len(part) else np.zeros(0, np.int32) for part in parts
    ]
    return (
        encoded.chunks[-1].dictionary if len(encoded) else pa.array([], pa.string())
    ), codes
