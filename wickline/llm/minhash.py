"""MinHash signatures of word n-grams, combined into LSH band hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wickline.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from wickline.llm.tasks import with_computed_columns
from wickline.llm.words import Words, hash_ngrams
from wickline.settings import require_fraction


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two texts are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` at the given `similarity`."""
        require_fraction("similarity", similarity)
        require_fraction("recall", recall)
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def pad_for_ngrams(
    words: Words, values: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Pad per-word values so that every text with at least one word has at least one n-gram.

    Returns the values zero-padded after each text, the n-gram offsets and the n-gram count per text.
    """
    pad_positions = np.repeat(words.bounds[1:], ngram_size - 1)
    counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
    text_offsets = words.bounds[:-1] + np.arange(len(counts)) * (ngram_size - 1)
    return (
        np.insert(values, pad_positions, 0),
        concat_ranges(text_offsets, counts),
        counts,
    )


def with_signature(docs: DataFrame, ngram_size: int, banding: Banding) -> DataFrame:
    """Replace `text` with a 128-bit hash of its words, their size in bytes, and its band hashes.

    A text without words has a null `content` and no bands.
    """

    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        padded, starts, counts = pad_for_ngrams(words, words.hashes, ngram_size)
        bands = _band_hashes(
            hash_ngrams(padded, ngram_size)[starts], counts[counts > 0], banding
        )
        spans = words.spans(words.bounds[:-1], words.bounds[1:])
        content_hashes = [
            xxhash.xxh3_128_digest(span) if span else None for span in spans
        ]
        return [
            pa.array(content_hashes, pa.binary()),
            pa.array(np.diff(words.starts[words.bounds])),
            pa.ListArray.from_arrays(
                lengths_to_offsets((counts > 0) * banding.bands), bands.ravel()
            ),
        ]

    schema = "content binary, n_bytes bigint, bands array<bigint>"
    return with_computed_columns(
        docs, "text", compute_signatures, schema, keep_input=False, slice_bytes=1 << 19
    )


def _band_hashes(
    ngram_hashes: np.ndarray, counts: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row of band hashes per text, seeded per band to avoid cross-band matches."""
    seeds = mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    # Multiplying by an odd number permutes the odd 32-bit values.
    values = ngram_hashes.astype(np.uint32) | 1
    text_offsets = lengths_to_offsets(counts)[:-1]
    permuted = np.empty_like(values)
    hashes = np.repeat(seeds[: banding.bands, None], len(counts), axis=1)
    for hash_index, factor in enumerate(seeds.astype(np.uint32) | 1):
        min_hashes = np.minimum.reduceat(
            np.multiply(values, factor, out=permuted), text_offsets
        )
        band = hash_index // banding.rows
        hashes[band] = mix64(hashes[band] ^ min_hashes)
    return hashes.T.view(np.int64)
