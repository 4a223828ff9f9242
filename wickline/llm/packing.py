"""Pack documents into training sequences in order, choosing splits by dynamic programming."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from wickline.llm.byte_tokens import ByteTokenizer, load_byte_tokenizer
from wickline.llm.id_ranges import IdRanges
from wickline.llm.tasks import cache_per_worker, slice_batches
from wickline.llm.token_memo import ID_TYPE
from wickline.settings import require_positive

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, token_ids binary"
)

_SEQUENCES_PER_RANGE = 1 << 32
_TOKENIZE_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Packing:
    """Sequence packing configuration. Split penalties are measured in padding tokens.

    Splitting at a document boundary is free, and at a sentence boundary costs
    `sentence_cut_penalty`. A sentence longer than `forced_cut_spacing` tokens may also be split
    at that interval, at a cost of `forced_cut_penalty`, so sentences of any length can be packed.

    Splits are optimised per chunk of about `stretch_tokens` tokens, within id ranges of about
    `docs_per_range` documents. Each chunk ends a sequence, wasting half a sequence on average.
    """

    max_tokens: int = 1024
    end_id: int = 0
    sentence_cut_penalty: int = 8
    forced_cut_penalty: int = 64
    forced_cut_spacing: int = 64
    stretch_tokens: int = 1 << 21
    docs_per_range: int = 1024

    def __post_init__(self) -> None:
        for name in (
            "max_tokens",
            "forced_cut_spacing",
            "stretch_tokens",
            "docs_per_range",
        ):
            require_positive(name, getattr(self, name))


class _Document(NamedTuple):
    id_range: int
    doc_id: int | None
    ids: np.ndarray


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: Packing = Packing()
) -> DataFrame:
    """Pack documents into sequences in `doc_id` order, and return one row per piece.

    Each document is encoded as the token ids of its full `text` plus `end_id`. A piece is the part
    of one document within one sequence: `start` is its token offset in the document, and `offset`
    its token offset in the sequence. Sequence ids increase in document order but are not
    consecutive. Text is shuffled once, and the result is independent of input partitioning.

    A null or empty text yields only `end_id`, and a long text spans multiple sequences. Rows with
    duplicate ids are all packed, ordered by text; null ids sort first. Other columns are ignored,
    and empty input gives no pieces.
    """
    definition = load_byte_tokenizer(tokenizer_path)
    get_tokenizer = cache_per_worker(docs.sparkSession, ByteTokenizer, definition)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            document
            for batch in slice_batches(batches, "text", _TOKENIZE_BATCH_BYTES)
            for document in _tokenise_batch(batch, get_tokenizer(), config.end_id)
        )
        for range_index, range_docs in groupby(documents, attrgetter("id_range")):
            next_sequence_id = range_index * _SEQUENCES_PER_RANGE
            for chunk in _stretches(range_docs, config.stretch_tokens):
                pieces = _pack_documents(
                    chunk, next_sequence_id, get_tokenizer(), config
                )
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    partitioned = IdRanges.of(texts, config.docs_per_range).in_order(texts, "text")
    return partitioned.mapInArrow(pack_partition, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = Packing.max_tokens
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with piece lengths for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.col("pieces.length").alias("piece_lengths"),
        padding_length(F.col("length"), max_tokens).alias("padding"),
    )


def padding_length(length: Column, max_tokens: int) -> Column:
    """Return the padding needed to reach `max_tokens`, or 0 if `length` is a power of two."""
    return F.when(F.bit_count(length) == 1, 0).otherwise(max_tokens - length)


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_tokens: int
) -> list[int]:
    """Return the split positions, endpoints included, that minimise unused capacity plus penalties.

    A sequence from split j to split i costs `max_tokens - (positions[i] - positions[j])` plus the
    penalty of i. The best j therefore minimises `cost + position` within `max_tokens` of i, and a
    monotonic queue tracks that sliding-window minimum. Ties favour the longer sequence.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        while positions[queue[0][1]] < positions[index] - max_tokens:
            queue.popleft()
        min_value, predecessors[index] = queue[0]
        value = min_value + max_tokens + penalties[index]
        while queue and queue[-1][0] > value:
            queue.pop()
        queue.append((value, index))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _tokenise_batch(
    batch: pa.RecordBatch, tokenizer: ByteTokenizer, end_id: int
) -> Iterator[_Document]:
    token_ids, bounds = tokenizer.encode(batch["text"])
    terminated_ids = np.insert(token_ids, bounds[1:], end_id)
    ids_per_doc = (
        terminated_ids[start:stop]
        for start, stop in pairwise(bounds + np.arange(len(bounds)))
    )
    return map(
        _Document,
        batch["id_range"].to_pylist(),
        batch["doc_id"].to_pylist(),
        ids_per_doc,
    )


def _stretches(
    documents: Iterator[_Document], target_tokens: int
) -> Iterator[list[_Document]]:
    chunk, token_count = [], 0
    for document in documents:
        chunk.append(document)
        token_count += len(document.ids)
        if token_count >= target_tokens:
            yield chunk
            chunk, token_count = [], 0
    if chunk:
        yield chunk


def _candidate_splits(
    doc_bounds: np.ndarray, sentence_starts: np.ndarray, config: Packing
) -> tuple[list[int], list[int]]:
    """Return all candidate split positions and their penalties."""
    boundaries = np.union1d(doc_bounds, sentence_starts)
    spacing = min(config.forced_cut_spacing, config.max_tokens)
    n_forced = (np.diff(boundaries) - 1) // spacing
    forced_splits = np.repeat(boundaries[:-1], n_forced) + spacing * concat_ranges(
        np.ones_like(n_forced), n_forced
    )
    positions = np.sort(np.concatenate((boundaries, forced_splits)))
    penalties = np.full(len(positions), config.sentence_cut_penalty)
    penalties[np.searchsorted(positions, forced_splits)] = config.forced_cut_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_documents(
    chunk: list[_Document],
    first_sequence_id: int,
    tokenizer: ByteTokenizer,
    config: Packing,
) -> pa.RecordBatch:
    token_ids = np.concatenate([document.ids for document in chunk])
    doc_bounds = lengths_to_offsets([len(document.ids) for document in chunk])
    candidates = _candidate_splits(
        doc_bounds, tokenizer.sentence_starts(token_ids), config
    )
    splits = np.array(find_optimal_splits(*candidates, config.max_tokens))
    piece_bounds = np.union1d(doc_bounds, splits)
    starts = piece_bounds[:-1]
    doc_index, seq_index = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (doc_bounds, splits)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in chunk], pa.int64()
            ).take(doc_index),
            "start": starts - doc_bounds[doc_index],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_index],
            "sequence_id": first_sequence_id + seq_index,
            "offset": starts - splits[seq_index],
            "token_ids": to_binary_array(token_ids, piece_bounds * ID_TYPE.itemsize),
        }
    )
