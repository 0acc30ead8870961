"""Serialize numeric arrays as compact binary values that are opaque to Spark."""

import numpy as np
import pyarrow as pa

from tiffin.llm.tasks import lengths_to_offsets

# Schema of the columns returned by ``pack_counts``.
COUNTS_SCHEMA = "small_counts binary, large_counts binary"
_OVERFLOW_MARKER = 255


def pack_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one value per slice between consecutive offsets."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_slices(slices: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode and concatenate binary slices into one array of ``dtype``."""
    return np.frombuffer(b"".join(slices.to_pylist()), dtype)


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack slices at one byte per count, storing the rare large counts in an overflow column."""
    is_large = counts >= _OVERFLOW_MARKER
    large_counts = counts[is_large].astype(np.int64)
    return {
        "small_counts": pack_slices(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large_counts": pack_slices(
            large_counts, lengths_to_offsets(is_large)[offsets]
        ),
    }


def unpack_counts(table: pa.Table) -> np.ndarray:
    """Decode and concatenate the packed counts from all rows."""
    counts = unpack_slices(table["small_counts"], np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = unpack_slices(table["large_counts"], np.int64)
    return counts


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress 32-bit integers, splitting them into byte planes because high bytes are similar."""
    byte_planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def unpack_numbers(packed: bytes, count: int) -> np.ndarray:
    """Decompress the ``count`` integers packed by ``pack_numbers``."""
    byte_planes = np.frombuffer(
        pa.decompress(packed, 4 * count, "zstd"), np.uint8
    ).reshape(4, count)
    return np.frombuffer(byte_planes.T.tobytes(), "<i4")
