"""Tokenise batches of texts into words and hash their n-grams.

Words are delimited by ASCII whitespace: the space character and code points 9 to 13.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null is treated as an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )


@dataclass(frozen=True)
class Words:
    """Tokenised texts with batch-wide word indices. Text `i` starts at word `bounds[i]`.

    `joined` holds every word followed by one space, and `starts` holds each word's offset in it.
    `sources` holds each word's byte offset in its original text.
    """

    joined: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, offsets = flatten_bytes(texts, suffix=b" ")
        is_space = (data == _SPACE) | (data - np.uint8(9) <= 4)
        prev_is_space = np.roll(is_space, 1)
        source_starts = np.flatnonzero(prev_is_space & ~is_space)
        source_ends = np.flatnonzero(is_space & ~prev_is_space)
        starts = lengths_to_offsets(source_ends - source_starts + 1)
        joined = data[~(is_space & prev_is_space)]
        joined[starts[1:] - 1] = _SPACE
        bounds = np.searchsorted(source_starts, offsets)
        return cls(
            joined,
            starts,
            bounds,
            source_starts - np.repeat(offsets[:-1], np.diff(bounds)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spans(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> list[bytes]:
        """Return the bytes of each [start, stop) word range, with a space after every word."""
        joined = self.joined.tobytes()
        byte_ranges = zip(
            self.starts[start_indices].tolist(),
            self.starts[stop_indices].tolist(),
            strict=True,
        )
        return [joined[start:stop] for start, stop in byte_ranges]

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, assigning one ID per distinct word in this batch."""
        return (
            to_binary_array(self.joined, self.starts)
            .dictionary_encode()
            .indices.to_numpy()
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, stable across batches: the sum of its 8-byte chunk hashes."""
        padded = np.concatenate((self.joined, np.zeros(8, np.uint8)))
        chunk_view = np.ndarray(len(self.joined), "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = (
                chunk_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
            )
            return mix64(chunks + bytes_left.view(np.uint64) * _HASH_MULTIPLIER)

        lengths = np.diff(self.starts) - 1
        hashes = hash_chunks(self.starts[:-1], lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_extra = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra)
        offsets = 8 * concat_ranges(np.ones_like(long_words), num_extra)
        extra_hashes = hash_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, extra_hashes)
        return hashes


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count].copy()
    for shift in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + count]
    return mix64(hashes)
