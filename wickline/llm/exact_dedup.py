"""Exact deduplication using a sharded index of cuckoo filters.

Texts are sharded by their 64-bit digest. The shard's filter identifies most new texts immediately,
and each hit is verified against the texts in the digest's bucket, so neither false positives nor
hash collisions can merge different documents. A filter that overflows is rebuilt with a larger
capacity from the stored digests.

`exact_duplicates` builds a temporary index for one DataFrame. `DigestIndex` persists the index to a
directory, supporting incremental deduplication of later batches and deletion of texts.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.literals import create_literal_df
from wickline.llm.cuckoo import CuckooFilter
from wickline.llm.skew import with_group_columns
from wickline.llm.tasks import slice_batches
from wickline.operators.lookups import broadcast_if_small
from wickline.schemas import to_ddl
from wickline.settings import require_positive
from wickline.sources.folders import checkpoint_with_file_packing
from wickline.sources.workspace import Workspace

# Message kinds, in the order a shard processes them. Filters are serialised into the `text` column.
_FILTER, _STORED, _INSERT, _DELETE = range(4)

_CONTENT_SCHEMA = {
    "shard": "bigint",
    "digest": "bigint",
    "text": "binary",
    "keep_id": "bigint",
    "group_size": "bigint",
}
_MESSAGE_SCHEMA = {**_CONTENT_SCHEMA, "kind": "bigint"}
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {name: "binary" if name == "text" else "int64" for name in _MESSAGE_SCHEMA}
)

_SLICE_BYTES = 8 << 20
# Approximate task memory overhead per entry, excluding the text itself.
_ENTRY_BYTES = 256


def exact_duplicates(docs: DataFrame, shard_bytes: int = 1 << 20) -> DataFrame:
    """Group identical texts and return each row's `keep_id`, `group_size`, `kept` and `text_sha256`.

    Full texts are compared without normalisation, and null is treated as empty. Each group keeps its
    largest `doc_id`, or a null id if it has no other. Duplicate rows are each counted and returned
    with the same result. Other columns are ignored, and empty input returns no rows.

    Texts are shuffled once, after map-side aggregation of duplicates. Each task then holds the
    distinct texts of one shard in memory at a time, roughly `shard_bytes` in total.
    """
    require_positive("shard_bytes", shard_bytes)
    doc_hashes = _hash_documents(docs)
    total_bytes = doc_hashes.agg(F.sum(F.col("n_bytes") + _ENTRY_BYTES)).first()[0] or 1
    messages = _preaggregate_duplicates(
        docs, math.ceil(total_bytes / shard_bytes), _INSERT
    )
    return _join_group_results(doc_hashes, _process_shards(messages, least_size=2))


class DigestIndex:
    """A persistent index of a corpus's live texts, with one cuckoo filter per shard.

    An update shuffles only the stored texts whose digests hit a filter, and reads none if there
    are no hits. Writing the filters commits it, so an interrupted update leaves the index unchanged.
    The shard count is fixed by the first write; each shard's portion of an update must fit in one
    task. Rows are handled as in `exact_duplicates`. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = 4096) -> None:
        require_positive("shards", shards)
        workspace = Workspace(spark, path)
        self._filters = workspace.versioned(
            "filters", {"shard": "bigint", "slots": "binary"}
        )
        self._content = workspace.versioned(
            "content", {**_CONTENT_SCHEMA, "change_no": "int"}
        )
        layout = workspace.versioned("layout", {"shards": "bigint"})
        layout.commit(
            create_literal_df(spark, [(shards,)], **layout.columns), version=0
        )
        self._shards = layout.read().first().shards

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert documents and return their `exact_duplicates` results against all live documents."""
        return _join_group_results(_hash_documents(docs), self._change(docs, _INSERT))

    def delete(self, docs: DataFrame) -> None:
        """Delete these texts and all their duplicates, so they are treated as new if reinserted.

        Texts that are not live are ignored. Files from earlier versions are not rewritten.
        """
        self._change(docs, _DELETE)

    def live(self) -> DataFrame:
        """Return the deduplicated corpus: each live `text` with its `keep_id` and `group_size`."""
        records = _get_live_records(self._stored())
        return records.select(F.col("text").cast("string"), "keep_id", "group_size")

    def _stored(self) -> DataFrame:
        return self._content.read(before=self._filters.next_version())

    def _change(self, docs: DataFrame, kind: int) -> DataFrame:
        version = self._filters.next_version()
        filters = self._filters.read_version(version - 1)
        updates = checkpoint_with_file_packing(
            _preaggregate_duplicates(docs, self._shards, kind)
        )
        hits = broadcast_if_small(_probe_filters(updates, filters))
        candidates = _get_live_records(self._stored().join(hits, "digest", "left_semi"))
        messages = updates.unionByName(
            candidates.withColumn("kind", F.lit(_STORED))
        ).unionByName(
            filters.selectExpr("shard", "slots AS text", f"{_FILTER} AS kind"),
            allowMissingColumns=True,
        )
        results = checkpoint_with_file_packing(_process_shards(messages, least_size=0))
        changed = results.where(F.col("kind") == _STORED)
        self._content.stage(changed.withColumn("change_no", F.lit(version)), version)
        filters = results.where(F.col("kind") == _FILTER).selectExpr(
            "shard", "text AS slots"
        )
        overflowed = broadcast_if_small(filters.where("slots IS NULL").select("shard"))
        overflowed_content = self._content.read(before=version + 1).join(
            overflowed, "shard", "left_semi"
        )
        self._filters.commit(
            filters.dropna().union(_rebuilt(overflowed_content)), version
        )
        return results


def _text_as_binary() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _digest(text: Column) -> Column:
    return F.xxhash64(text)


def _hash_documents(docs: DataFrame) -> DataFrame:
    sha256 = F.unhex(F.sha2(_text_as_binary(), 256))
    n_bytes = F.length(_text_as_binary()).cast("bigint")
    doc_hashes = docs.select(F.col("doc_id").cast("bigint"), sha256, n_bytes)
    return checkpoint_with_file_packing(doc_hashes.toDF("doc_id", "sha256", "n_bytes"))


def _join_group_results(doc_hashes: DataFrame, results: DataFrame) -> DataFrame:
    """Join each duplicate group's results to its documents. Unique documents keep their own id."""
    groups = results.where("group_size > 1").selectExpr(
        "unhex(sha2(text, 256)) AS sha256", "keep_id", "group_size"
    )
    joined = with_group_columns(
        doc_hashes, checkpoint_with_file_packing(groups), "sha256", "group_size"
    )
    return joined.selectExpr(
        "doc_id",
        "nvl(keep_id, doc_id) AS keep_id",
        "nvl(group_size, 1L) AS group_size",
        "doc_id <=> nvl(keep_id, doc_id) AS kept",
        "lower(hex(sha256)) AS text_sha256",
    )


def _preaggregate_duplicates(docs: DataFrame, shards: int, kind: int) -> DataFrame:
    """Combine duplicates map-side into messages that each represent one or more copies of a text.

    Each task buffers repeated texts across batches, so it emits a frequent text roughly once.
    """
    df = docs.select(
        _text_as_binary(), F.col("doc_id").cast("bigint"), F.lit(1).cast("bigint")
    )
    df = df.toDF("text", "keep_id", "group_size")

    def combine_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            grouped = pa.Table.from_batches([*buffered, batch]).group_by(
                "text", use_threads=False
            )
            aggregated = grouped.aggregate([("keep_id", "max"), ("group_size", "sum")])
            aggregated = aggregated.rename_columns(batch.schema.names).cast(
                batch.schema
            )
            is_duplicate = pc.field("group_size") > 1
            yield from aggregated.filter(~is_duplicate).to_batches()
            ranked = aggregated.filter(is_duplicate).sort_by(
                [("group_size", "descending")]
            )
            entry_sizes = pc.binary_length(ranked["text"]).to_numpy() + _ENTRY_BYTES
            cutoff = int(entry_sizes.cumsum().searchsorted(_SLICE_BYTES)) + 1
            yield from ranked[cutoff:].to_batches()
            buffered = ranked[:cutoff].to_batches()
        yield from buffered

    hashed = df.mapInArrow(combine_duplicates, df.schema).withColumn(
        "digest", _digest(F.col("text"))
    )
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards))
    return hashed.withColumns({"shard": shard, "kind": F.lit(kind)})


def _probe_filters(updates: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the incoming digests that may be present in their shard's filter."""

    def probe(incoming: pa.Table, stored: pa.Table) -> pa.Table:
        shard_filter = CuckooFilter(*stored["slots"].to_pylist())
        hits = [
            digest
            for digest in incoming["digest"].to_pylist()
            if digest in shard_filter
        ]
        return pa.table({"digest": pa.array(hits, pa.int64())})

    digests = updates.select("shard", "digest").distinct().groupBy("shard")
    return digests.cogroup(filters.groupBy("shard")).applyInArrow(
        probe, "digest bigint"
    )


def _get_live_records(content: DataFrame) -> DataFrame:
    """Return the latest record for each text, unless it is a tombstone (`group_size` of 0)."""
    latest = F.max_by(F.struct("keep_id", "group_size"), "change_no").alias("last")
    records = content.groupBy("shard", "digest", "text").agg(latest)
    return records.select("shard", "digest", "text", "last.*").where("group_size > 0")


def _rebuilt(content: DataFrame) -> DataFrame:
    """Rebuild filters from the stored digests alone. Relies on updates always writing whole buckets."""

    def build_filter(keys: pa.Table) -> pa.Table:
        slots = bytes(CuckooFilter().resized(sorted(keys["digest"].to_pylist())))
        return pa.table({"shard": keys["shard"][:1], "slots": [slots]})

    latest = F.max(F.struct("change_no", "group_size")).alias("last")
    live_digests = (
        content.groupBy("shard", "digest")
        .agg(latest)
        .where("last.group_size > 0")
        .drop("last")
    )
    return live_digests.groupBy("shard").applyInArrow(
        build_filter, "shard bigint, slots binary"
    )


@dataclass(slots=True)
class _Group:
    text: bytes
    keep_id: int | None = None
    size: int = 0


class _Shard:
    """In-memory shard state: its filter and the digest buckets that the current update may touch."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.stored_filter: CuckooFilter | None = None
        self.buckets: dict[int, list[_Group]] = defaultdict(list)

    def receive(
        self, digest: int, text: bytes, keep_id: int | None, size: int, kind: int
    ) -> None:
        if kind == _FILTER:
            self.filter = self.stored_filter = CuckooFilter(text)
        elif kind == _STORED:
            self.buckets[digest].append(_Group(text, keep_id, size))
        elif kind == _INSERT:
            group = self._verified(digest, text) or self._admitted(digest, text)
            ids = (doc_id for doc_id in (group.keep_id, keep_id) if doc_id is not None)
            group.keep_id, group.size = max(ids, default=None), group.size + size
        elif group := self._verified(digest, text):
            group.size = 0
            if not any(other.size for other in self.buckets[digest]):
                self.filter.delete(digest)

    def outcome(self, least_size: int) -> Iterator[tuple]:
        """Yield the filter, then the groups. An overflowed stored filter is nulled to trigger a rebuild."""
        is_filter_complete = self.stored_filter in (None, self.filter)
        yield None, (
            bytes(self.filter) if is_filter_complete else None
        ), None, None, _FILTER
        for digest, bucket in self.buckets.items():
            for group in bucket:
                if group.size >= least_size:
                    yield digest, group.text, group.keep_id, group.size, _STORED

    def _verified(self, digest: int, text: bytes) -> _Group | None:
        bucket = self.buckets.get(digest, ()) if digest in self.filter else ()
        return next(
            (group for group in bucket if group.size and group.text == text), None
        )

    def _admitted(self, digest: int, text: bytes) -> _Group:
        bucket = self.buckets[digest]
        bucket.append(_Group(text))
        if len(bucket) == 1 and not self.filter.insert(digest):
            self.filter = self.filter.resized(self.buckets)
        return bucket[-1]


def _process_shards(messages: DataFrame, least_size: int) -> DataFrame:
    """Apply each shard's messages, and return its filter and groups of at least `least_size` documents."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield from zip(
                *(batch[name].to_pylist() for name in _MESSAGE_SCHEMA), strict=True
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_messages in groupby(iter_rows(batches), itemgetter(0)):
            shard = _Shard()
            for _, *message in shard_messages:
                shard.receive(*message)
            rows = ((shard_id, *row) for row in shard.outcome(least_size))
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), _ARROW_MESSAGE_SCHEMA
            )

    partitioned = messages.repartition("shard").sortWithinPartitions("shard", "kind")
    return partitioned.mapInArrow(process_partition, to_ddl(_MESSAGE_SCHEMA))
