"""Arrow columns as flat NumPy arrays, for the steps that run inside tasks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed in one go: few enough for the temporary arrays to stay in the processor's cache.
_HASH_CHUNK_SIZE = 1 << 15


def flatten_bytes(
    values: pa.Array | pa.ChunkedArray, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets between them. Null counts as empty."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.binary()).fill_null(b"")
    if prefix or suffix:
        values = pc.binary_join_element_wise(prefix, values, suffix, b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    used = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return used, offsets.astype(np.int64) - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `data` between neighbouring byte offsets, without copying it."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_runs(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between neighbouring bounds into one value each."""
    data, offsets = flatten_bytes(values)
    return to_binary_array(data, offsets[bounds])


def listed(column: pa.Array | pa.ChunkedArray) -> list:
    """The values of a column without nulls, several times faster than `to_pylist`."""
    return column.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each item starts when all are laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs `start, start + 1, ...` of the given lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values in which every bit affects all others."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def slice_batch_by_bytes(
    batch: pa.RecordBatch, column: str, max_bytes: int, row_bytes: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, into slices with about `max_bytes` in one of its columns.

    Every row counts as at least `row_bytes`, which also bounds the number of rows in a slice.
    """
    sizes = np.maximum(
        pc.binary_length(batch[column]).fill_null(0).to_numpy(), row_bytes
    )
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def hashed_counts(
    data: np.ndarray,
    offsets: np.ndarray,
    shapes: Sequence[Sequence[int]],
    bucket_bits: int,
) -> np.ndarray:
    """Count byte patterns in hash buckets, with one row of counts per text.

    A shape lists the distances from a position at which its bytes are taken, up to four of them.
    All texts must start with the same padding, as long as the largest distance. A pattern that
    runs over the end of a text then sees only that padding, whichever text follows.
    """
    reach = max(map(max, shapes))
    padded = np.concatenate((data, data[:reach]))
    counts = np.zeros((len(offsets) - 1, 1 << bucket_bits), np.int64)
    for start in range(0, len(data), _HASH_CHUNK_SIZE):
        stop = min(start + _HASH_CHUNK_SIZE, len(data))
        first, last = np.searchsorted(offsets, [start, stop - 1], side="right") - 1
        shares = np.diff(np.clip(offsets[first : last + 2], start, stop))
        rows = np.repeat(np.arange(len(shares), dtype=np.uint32) << bucket_bits, shares)
        window = padded[start : stop + reach].astype(np.uint32)
        codes = np.empty((len(shapes), stop - start), np.uint32)
        for salt, (code, shape) in enumerate(zip(codes, shapes, strict=True), start=1):
            code[:] = salt
            for distance in shape:
                code <<= 8
                code |= window[distance : distance + stop - start]
            code *= np.uint32(0x9E3779B1)
            code ^= code >> 15
            code *= np.uint32(0x85EBCA6B)
            code >>= 32 - bucket_bits
            code |= rows
        found = np.bincount(codes.ravel(), minlength=len(shares) << bucket_bits)
        counts[first : last + 1] += found.reshape(len(shares), -1)
    return counts
