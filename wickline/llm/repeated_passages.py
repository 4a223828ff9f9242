"""Passage-level deduplication: remove passages that already occurred earlier in the corpus.

Documents are hash-partitioned into shards of a few megabytes. Then:

1. Every window of words selects the n-gram with the smallest hash as its anchor, as in winnowing.
   Identical windows select identical anchors, so only recurring anchors can belong to a duplicate.
2. The text segments around those anchors are shuffled by anchor and compared word by word. This
   confirms the repeated passages and finds the first occurrence of each.
3. Each shard compiles its passages into an Aho-Corasick automaton and streams all its documents
   through it, to locate the occurrences and remove the later ones.

Hashes only partition the work; every removal requires an exact word match. No automaton holds more
than one shard's passages, and each document is scanned by just one.

Boilerplate causes skew by sending a row from every shard to one task, so it is first detected in a
sample of the documents. Its anchors are not counted, and its windows need to be co-located only if
they precede their first occurrence in the sample. Anything the sample misses takes the regular
path, with the same result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.llm.arrays import listed, concat_ranges
from wickline.llm.expressions import columns_except
from wickline.llm.tasks import slice_batches
from wickline.llm.words import Words, hash_ngrams
from wickline.settings import require_positive
from wickline.sources.folders import checkpoint_with_file_packing

_ANCHOR_SCHEMA = "anchor bigint, shard int, uses int"
_SEGMENT_SCHEMA = (
    "route bigint, doc_id bigint, start bigint, shard int, words binary, recurs boolean"
)
_PASSAGE_SCHEMA = "shard int, words binary, doc_id bigint, start bigint"
_RESULT_SCHEMA = "text string, n_words bigint, removed_spans array<struct<start:bigint, stop:bigint>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

_MAX_DOC_ID = (1 << 63) - 1
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_NO_ANCHORS = np.empty(0, np.int64)

# The sampled boilerplate is sent to every task: at most 64 KB of anchors and 32 MB of windows.
_COMMON_ANCHORS = 1 << 13
_COMMON_WINDOWS = 1 << 15
_COMMON_WINDOW_BYTES = 1 << 10

# The location of a passage: (document id, word offset within the document).
Location = tuple[int, int]


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    A duplicate is a sequence of `window` words that also starts earlier in the corpus. The other
    settings affect only performance.

    Shorter anchors are fewer, but recur by chance more often. An anchor that occurs more than
    `crowded_uses` times is a hot key that would overload a task, so its windows are compared
    individually instead. One document in `probe_stride` is sampled to detect boilerplate.
    """

    window: int = 20
    anchor_words: int = 8
    crowded_uses: int = 1024
    shard_bytes: int = 2 << 20
    probe_stride: int = 64

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            require_positive(name, value)
        if self.anchor_words > self.window:
            raise ValueError(
                f"anchor_words must not exceed the window of {self.window}"
            )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove from each `text` every word covered by a window that also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or at a smaller offset in the same one.
    Windows are matched against the original input. A word is removed along with its trailing
    whitespace, and all other text is unchanged. `n_words`, `n_removed` and `removed_spans`,
    measured in words, are added or replaced; other columns pass through.

    Returns one row per input row. Null texts and texts shorter than a window are unchanged. Rows
    with the same id must be exact duplicates; they do not count as earlier than one another. A null
    id sorts last. Empty input produces empty output.
    """
    others = columns_except(docs, "text", "n_words", "n_removed", "removed_spans")
    sharded_docs = _assign_shards(docs, others, config.shard_bytes)
    # The texts are shuffled only once; all three steps read this shuffle's output.
    shards = sharded_docs.repartition("shard")
    passages = (
        _build_candidate_segments(shards, _Boilerplate.of(sharded_docs, config), config)
        .repartition("route")
        .sortWithinPartitions("route", "doc_id", "start")
        .mapInArrow(
            lambda batches: _confirm_repeated_passages(batches, config.window),
            _PASSAGE_SCHEMA,
        )
    )
    output_schema = StructType(
        [shards.schema["others"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    deduped = (
        shards.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(_remove_passages, output_schema)
    )
    n_removed = F.expr(
        "aggregate(removed_spans, 0L, (n, span) -> n + span.stop - span.start)"
    )
    return deduped.select(
        "others.*", "text", "n_words", n_removed.alias("n_removed"), "removed_spans"
    )


def _assign_shards(
    docs: DataFrame, others: list[Column], shard_bytes: int
) -> DataFrame:
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(math.ceil(total_bytes / shard_bytes), num_partitions)
    doc_id = F.col("doc_id").cast("bigint")
    shard_key = F.xxhash64(F.coalesce(doc_id, F.xxhash64("text")))
    return docs.select(
        F.pmod(shard_key, F.lit(num_shards)).cast("int").alias("shard"),
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc_id"),
        "text",
        F.struct(*others).alias("others"),
    )


@dataclass(frozen=True)
class _Boilerplate:
    """Hot `anchors` found in the sample, and their `windows` with the first sampled location."""

    anchors: np.ndarray
    windows: DataFrame

    @classmethod
    def of(cls, sharded_docs: DataFrame, config: PassageDedupConfig) -> Self:
        is_sampled = F.pmod(F.hash("doc_id", "shard"), F.lit(config.probe_stride)) == 0
        sample = checkpoint_with_file_packing(
            sharded_docs.where(is_sampled).drop("others")
        )

        def map_sample(
            transform: Callable[[pa.Table], pa.Table], schema: str
        ) -> DataFrame:
            def map_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in slice_batches(batches, "text", config.shard_bytes):
                    yield from transform(pa.table(batch)).to_batches()

            return sample.mapInArrow(map_batches, schema)

        anchors = (
            map_sample(
                lambda table: _count_anchors(table, _NO_ANCHORS, config), _ANCHOR_SCHEMA
            )
            .groupBy("anchor")
            .agg(F.sum("uses").alias("uses"))
            .where(F.col("uses") > config.crowded_uses)
            .orderBy(F.desc("uses"), "anchor")
            .limit(_COMMON_ANCHORS)
            .toArrow()["anchor"]
            .to_numpy()
        )
        windows = (
            map_sample(
                lambda table: _stretches(table, anchors, anchors, config),
                _SEGMENT_SCHEMA,
            )
            .where(F.length("words") <= _COMMON_WINDOW_BYTES)
            .groupBy("route", "words")
            .agg(
                F.min(F.struct("doc_id", "start")).alias("probed"),
                F.count("*").alias("slices"),
            )
            .orderBy(F.desc("slices"), "route")
            .limit(_COMMON_WINDOWS)
        )
        return cls(anchors, windows.drop("slices"))

    def scatter(self, segments: DataFrame) -> DataFrame:
        """For windows seen earlier in the sample, use that location and salt `route` by shard."""
        is_later = F.col("probed") < F.struct("doc_id", "start")
        overrides = {
            "route": F.xxhash64("route", "shard"),
            "doc_id": F.col("probed.doc_id"),
            "start": F.col("probed.start"),
            "recurs": F.lit(True),
        }
        updates = {
            name: F.when(is_later, overrides[name]).otherwise(F.col(name))
            for name in overrides
        }
        joined = segments.join(F.broadcast(self.windows), ["route", "words"], "left")
        return joined.withColumns(updates).select(segments.columns)


def _build_candidate_segments(
    shards: DataFrame, boilerplate: _Boilerplate, config: PassageDedupConfig
) -> DataFrame:
    """Return the segments around recurring anchors, each with its shuffle key in `route`."""
    boilerplate_anchors = boilerplate.anchors

    def extract_segments(documents: pa.Table, totals: pa.Table) -> pa.Table:
        recurring_anchors = totals["anchor"].to_numpy()
        hot_anchors = recurring_anchors[totals["uses"].to_numpy() > config.crowded_uses]
        return _stretches(
            documents,
            recurring_anchors,
            np.concatenate((hot_anchors, boilerplate_anchors)),
            config,
        )

    by_shard = shards.groupBy("shard")
    counts = by_shard.applyInArrow(
        lambda table: _count_anchors(table, boilerplate_anchors, config), _ANCHOR_SCHEMA
    )
    # Counts are pre-aggregated: an anchor has one row per shard, however many documents use it.
    totals = counts.withColumn("uses", F.sum("uses").over(Window.partitionBy("anchor")))
    cogrouped = by_shard.cogroup(totals.where("uses > 1").groupBy("shard"))
    return boilerplate.scatter(
        cogrouped.applyInArrow(extract_segments, _SEGMENT_SCHEMA)
    )


def _group_windows_by_anchor(
    words: Words, config: PassageDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, start offset and length of each run of windows sharing an anchor."""
    ngram_hashes = hash_ngrams(words.hashes, config.anchor_words)
    # Pack the position into the low bits, so the minimum hash also identifies its leftmost n-gram.
    min_hashes = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = config.window - config.anchor_words + 1
    while covered < ngrams_per_window:
        shift = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        covered += shift
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - config.window + 1, 0)
    )
    anchor_positions = (min_hashes[starts] & _POSITION_MASK).view(np.int64)
    runs = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    return (
        ngram_hashes[anchor_positions[runs]].view(np.int64),
        starts[runs],
        np.diff(runs, append=len(starts)),
    )


def _is_in(anchors: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(anchors, pa.array(value_set, pa.int64())).to_numpy(
        zero_copy_only=False
    )


def _count_anchors(
    documents: pa.Table, excluded_anchors: np.ndarray, config: PassageDedupConfig
) -> pa.Table:
    anchors, _, _ = _group_windows_by_anchor(Words.of(documents["text"]), config)
    distinct, counts = np.unique(
        anchors[~_is_in(anchors, excluded_anchors)], return_counts=True
    )
    shard = pa.repeat(documents["shard"][0], len(distinct))
    return pa.table(
        {"anchor": distinct, "shard": shard, "uses": counts.astype(np.int32)}
    )


def _stretches(
    documents: pa.Table,
    recurring_anchors: np.ndarray,
    hot_anchors: np.ndarray,
    config: PassageDedupConfig,
) -> pa.Table:
    """Return a shard's distinct segments around the given anchors, each at its first location."""
    documents = documents.sort_by("doc_id")
    words = Words.of(documents["text"])
    anchors, run_starts, run_lengths = _group_windows_by_anchor(words, config)
    is_hot = _is_in(anchors, hot_anchors)
    is_regular = _is_in(anchors, recurring_anchors) & ~is_hot
    hot_starts = concat_ranges(run_starts[is_hot], run_lengths[is_hot])
    window_hashes = hash_ngrams(words.hashes, config.window)[hot_starts].view(np.int64)
    routes = np.concatenate((anchors[is_regular], window_hashes))
    starts = np.concatenate((run_starts[is_regular], hot_starts))
    stops = (
        np.concatenate(((run_starts + run_lengths - 1)[is_regular], hot_starts))
        + config.window
    )
    spans = pa.array(words.spans(starts, stops), pa.binary())
    distinct = (
        pa.table({"route": routes, "words": spans, "start": starts})
        .group_by(["route", "words"], use_threads=False)
        .aggregate([("start", "min"), ("start", "count")])
    )
    earliest_starts = distinct["start_min"].to_numpy()
    doc_indices = np.searchsorted(words.bounds, earliest_starts, side="right") - 1
    return pa.table(
        {
            "route": distinct["route"],
            "doc_id": documents["doc_id"].take(doc_indices),
            "start": earliest_starts - words.bounds[doc_indices],
            "shard": documents["shard"].take(doc_indices),
            "words": distinct["words"],
            "recurs": distinct["start_count"].to_numpy() > 1,
        }
    )


def _confirm_repeated_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated passages from segments sorted by route and location.

    Each row includes the shard that must search for the passage and its earlier location.
    """
    state = _RouteState(None, window)
    for batch in filter(len, batches):
        resolved, unresolved = _resolve_uniform_routes(batch)
        yield resolved
        rows = zip(*map(listed, unresolved.columns), strict=True)
        matches = []
        for key, doc_id, start, shard, words, recurs in rows:
            if key != state.key:
                state = _RouteState(key, window)
            for passage, origin in state.add(words, (doc_id, start), recurs):
                matches.append((shard, passage, *origin))
        if matches:
            yield pa.record_batch(
                list(zip(*matches, strict=True)), schema=resolved.schema
            )


def _resolve_uniform_routes(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the passages of routes whose segments are all identical, and the unresolved rows.

    The first and last routes may continue in another batch, so they are left unresolved.
    """
    routes = batch["route"].to_numpy()
    words = batch["words"]
    is_route_start = np.append(True, routes[1:] != routes[:-1])
    route_starts = np.flatnonzero(is_route_start)
    route_indices = np.cumsum(is_route_start) - 1
    first_rows = route_starts[route_indices]
    words_changed = np.append(
        False, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    )
    is_unresolved = np.logical_or.reduceat(
        words_changed & ~is_route_start, route_starts
    )
    is_unresolved[[0, -1]] = True
    is_repeat = ~is_unresolved[route_indices] & (
        ~is_route_start | batch["recurs"].to_numpy(zero_copy_only=False)
    )
    resolved = {name: batch[name].filter(is_repeat) for name in ("shard", "words")}
    origins = {
        name: batch[name].take(first_rows[is_repeat]) for name in ("doc_id", "start")
    }
    return pa.record_batch(resolved | origins), batch.filter(
        is_unresolved[route_indices]
    )


class _RouteState:
    """Tracks the distinct segments of one route, which are few regardless of its row count."""

    def __init__(self, key: int | None, window: int) -> None:
        self.key, self._window = key, window
        self._stretches: dict[bytes, Location] = {}
        self._windows: dict[tuple[bytes, ...], Location] = {}

    def add(
        self, words: bytes, location: Location, recurs: bool
    ) -> Iterator[tuple[bytes, Location]]:
        """Record the next segment and yield its repeated passages with their first locations."""
        is_new = words not in self._stretches
        origin = self._stretches.setdefault(words, location)
        if recurs or not is_new:
            yield words, origin
        if is_new and len(self._stretches) > 1:
            if not self._windows:
                self._known_windows(next(iter(self._stretches)))
            seen_windows = self._known_windows(words)
            # The windows of a segment all overlap, so the first and last cover the rest.
            for window_words in dict.fromkeys(seen_windows[:1] + seen_windows[-1:]):
                yield b" ".join(window_words) + b" ", self._windows[window_words]

    def _known_windows(self, words: bytes) -> list[tuple[bytes, ...]]:
        (doc_id, start), tokens, seen_windows = (
            self._stretches[words],
            tuple(words.split()),
            [],
        )
        for offset in range(len(tokens) - self._window + 1):
            window_words = tokens[offset : offset + self._window]
            location = (doc_id, start + offset)
            if self._windows.setdefault(window_words, location) != location:
                seen_windows.append(window_words)
        return seen_windows


def _encode_words(words: Words) -> str:
    """Hash each word to one of 32 characters. A small alphabet keeps the automaton small and fast."""
    return (words.hashes >> 59 | 64).astype(np.uint8).tobytes().decode()


def _build_automaton(
    passages: pa.Table,
) -> tuple[ahocorasick.Automaton, dict[bytes, Location]]:
    """Return an automaton over the encoded passages, and the earliest location of each passage."""
    latest_first = passages.sort_by([("doc_id", "descending"), ("start", "descending")])
    texts, doc_ids, starts = (
        listed(latest_first[name]) for name in ("words", "doc_id", "start")
    )
    origins = dict(zip(texts, zip(doc_ids, starts, strict=True), strict=True))
    words = Words.of(pa.array(list(origins), pa.binary()))
    encoded = _encode_words(words)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start, stop in pairwise(words.bounds.tolist()):
        automaton.add_word(encoded[start:stop])
    automaton.make_automaton()
    return automaton, origins


def _find_repeated_spans(
    doc_ids: list[int], words: Words, passages: pa.Table
) -> Iterator[list[tuple[int, int]]]:
    """Yield, for each document, the merged word spans of passages that occurred earlier."""
    automaton, origins = _build_automaton(passages)
    encoded = _encode_words(words)
    joined = words.joined.tobytes()
    for doc_id, (doc_start, doc_stop) in zip(
        doc_ids, pairwise(words.bounds), strict=True
    ):
        spans = []
        offsets = memoryview(words.starts[doc_start : doc_stop + 1])
        for end, length in (
            automaton.iter(encoded[doc_start:doc_stop]) if origins else ()
        ):
            start, stop = end + 1 - length, end + 1
            origin = origins.get(joined[offsets[start] : offsets[stop]])
            if origin and origin < (doc_id, start):
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, stop))
        yield spans


def _remove_passages(documents: pa.Table, passages: pa.Table) -> pa.Table:
    words = Words.of(documents["text"])
    removed_spans = list(
        _find_repeated_spans(listed(documents["doc_id"]), words, passages)
    )
    texts = documents["text"].cast(pa.binary()).to_pylist()
    for row, (text, spans) in enumerate(zip(texts, removed_spans, strict=True)):
        if spans:
            byte_offsets = np.append(
                words.sources[words.bounds[row] : words.bounds[row + 1]], len(text)
            )
            boundaries = [0, *byte_offsets[np.ravel(spans)], len(text)]
            texts[row] = b"".join(
                text[start:stop] for start, stop in batched(boundaries, 2)
            )
    return pa.table(
        {
            "others": documents["others"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "removed_spans": pa.array(removed_spans, _SPANS_TYPE),
        }
    )
