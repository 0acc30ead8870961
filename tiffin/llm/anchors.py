"""Content-defined selection of the suffixes needed for a sparse suffix sort.

In every span of ``length // 4`` positions, the position whose next eight bytes have the lowest hash
is an anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003). The bytes between consecutive
anchors form a phrase. A window (any ``length`` consecutive bytes) is assigned to the anchor of its
first span and contains that anchor's core: the following phrases that are guaranteed to have the
same boundaries wherever the window occurs. Two windows are therefore equal if and only if their
cores and their flanks (the bytes on either side of the core) are equal.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

MIN_LENGTH = 32
# Maximum phrases per core. Periodic text has very short phrases, so its cores are truncated and
# the flanks cover more of each window.
CORE_PHRASES = 16

_GRAM_BYTES = 8
_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64(2**20 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """A text's anchors. Windows starting in ``[first[i], stop[i])`` belong to anchor ``i``."""

    start: np.ndarray
    phrases: np.ndarray
    core_end: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def find_anchors(data: bytes, length: int) -> Anchors:
    """Find the anchors in ``data``, which must be at least ``length`` bytes long."""
    span = length // 4
    grams = np.ndarray((len(data) - _GRAM_BYTES + 1,), "<u8", data, strides=(1,))
    start_chunks = []
    first_chunks = []
    previous_anchor = -1
    for offset in range(0, len(grams) - span + 1, _CHUNK_SIZE):
        minimizers = _find_minimizer_positions(
            grams[offset : offset + _CHUNK_SIZE + span - 1], span
        )
        changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        if offset + minimizers[0] != previous_anchor:
            changes = np.concatenate([[0], changes])
        start_chunks.append(minimizers[changes] + offset)
        first_chunks.append(changes + offset)
        previous_anchor = offset + minimizers[-1]
    start = np.concatenate(start_chunks)
    first = np.concatenate(first_chunks)
    index = np.arange(len(start))
    stable_length = length - 2 * span - _GRAM_BYTES + 2
    last = np.minimum(start.searchsorted(start + stable_length), index + CORE_PHRASES)
    stop = np.minimum(np.concatenate([first[1:], [len(data)]]), len(data) - length + 1)
    return Anchors(start, last - index, start.take(last, mode="clip"), first, stop)


def hash_prefixes(data: bytes, start: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the first two phrases of each anchor that has at least two.

    Every core contains at least two phrases.
    """
    bounds = start.tolist()
    hashes = [
        xxh3_64_intdigest(data[begin:end], middle - begin)
        for begin, middle, end in zip(bounds, bounds[1:], bounds[2:])
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def hash_flanks(data: bytes, *bounds: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each core's flanks, given begin, core start, core end and end."""
    hashes = [
        xxh3_64_intdigest(
            data[begin:core_start] + data[core_end:end], core_start - begin
        )
        for begin, core_start, core_end, end in zip(
            *(bound.tolist() for bound in bounds)
        )
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _find_minimizer_positions(grams: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding span, taking the leftmost on ties."""
    keys = (grams + np.uint64(1)) * _HASH_MULTIPLIER
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _POSITION_MASK).view(np.int64)
