"""Tokenisation that splits texts into chunks and caches the token ids of each distinct chunk.

Token ids are stored as binary values of little-endian unsigned 32-bit integers. Training data
loaders read that layout directly, and Spark transfers it far faster than an array.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wickline.llm.arrays import to_binary_array, concat_runs, listed

ID_TYPE = np.dtype("<u4")

# Python's memory overhead per entry in a dict of bytes, excluding the payload.
_ENTRY_BYTES = 128


class TokenCache:
    """A cache of token ids by chunk (usually a single word), limited to `max_bytes`.

    `encode_chunks` encodes each chunk independently. Caching does not affect results. When full,
    the cache evicts the newest entries, which are the rarest words.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], list[bytes]],
        max_bytes: int = 96 << 20,
    ) -> None:
        self._encode_chunks = encode_chunks
        self._room = max_bytes
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.Array:
        """Return the token ids of each text in `data`.

        `split_mask` indicates, for each pair of adjacent bytes, whether the text can be split
        between them without changing its tokens.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._look_up(listed(chunks.dictionary)).take(chunks.indices)
        return concat_runs(ids, np.searchsorted(chunk_offsets, offsets))

    def _look_up(self, distinct_chunks: list[bytes]) -> pa.Array:
        ids = list(map(self._known.get, distinct_chunks))
        misses = [index for index, chunk_ids in enumerate(ids) if chunk_ids is None]
        encoded = self._encode_chunks(
            [distinct_chunks[index].decode(errors="replace") for index in misses]
        )
        for index, chunk_ids in zip(misses, encoded, strict=True):
            ids[index] = self._known[distinct_chunks[index]] = chunk_ids
            self._room -= len(distinct_chunks[index]) + len(chunk_ids) + _ENTRY_BYTES
        if self._room < 0:
            target_size = len(self._known) * 7 // 8
            while len(self._known) > target_size or self._room < 0:
                self._room += sum(map(len, self._known.popitem())) + _ENTRY_BYTES
        return pa.array(ids, pa.binary())
