"""Near-duplicate detection with a self-join on the Jaccard similarity of word n-grams.

Identical texts are deduplicated first. The LSH band hashes of the distinct texts are shuffled, and
texts that share a band hash (a bucket) become candidates. Pairs are never materialised, since a
large near-duplicate group has too many. Instead, candidates are partitioned into cells (blocks of
similar texts), and a task compares two cells at a time with a matrix product over their full n-gram
sets. It returns only each text's link count and connected component.

Pages generated from one template create hot buckets without being near duplicates. Hot buckets are
therefore split first with an exact prefix filter, which only separates texts that cannot be linked.

When only the classes are needed, a first pass connects each large group in linear time, and texts
that are already connected are never compared again.

Aggregates are checkpointed before they are joined back. This gives a plain shuffle join, in which
adaptive query execution can split partitions skewed by a hot bucket or a group of duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import to_binary_array
from wickline.llm.components import connected_components
from wickline.llm.minhash import Banding, pad_for_ngrams, with_signature
from wickline.llm.rare_grams import find_candidate_clusters
from wickline.llm.words import Words
from wickline.operators import lookups
from wickline.operators.segments import repartition_by_keys
from wickline.settings import require_positive
from wickline.sources.folders import checkpoint_with_file_packing

# A group of similar texts is spread over up to this many cells before the cell size increases.
_SPREAD_CELLS = 16
# Approximate number of texts per hot bucket that are replicated to every cell of its home group.
_NUM_PIVOTS = 16
_MATRIX_ENTRIES = 1 << 22

_HAS_HOT_BUCKETS = "size(crowds) > 0"
_TILE_KEY = ("low_cell", "high_cell")
_LINKS_SCHEMA = "node bigint, root bigint, links bigint"


@dataclass(frozen=True)
class Similarity:
    """Join settings: texts are linked if their `gram_words`-gram sets reach the Jaccard `threshold`.

    LSH bands and rows are chosen, within `max_hashes`, so that a pair exactly at the threshold is
    found with probability `recall`; more similar pairs are missed far less often. The cell size
    limits bound task memory and never drop data.
    """

    threshold: float = 0.8
    gram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 128
    min_cell_texts: int = 128
    max_cell_texts: int = 2048
    max_cell_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            require_positive(name, value)
        self.banding()

    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each `doc_id` with its `class_id` and its number of links to other documents, `n_links`.

    A class is a connected component of linked documents, identified by its smallest id. Full texts
    are compared without normalising words. A text shorter than one n-gram is linked only to texts
    with the same words, and null or blank texts are never linked.

    Rows with the same id must be duplicates; each gets an output row and counts as a link for the
    others. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    doc_signatures, distinct_texts = _compute_signatures(docs, similarity)
    candidates, bodies = _refine_candidates(
        _find_candidates(distinct_texts, similarity), docs, similarity
    )
    matches = _findings(_assign_tiles(candidates, similarity), bodies, similarity)
    text_classes = (
        distinct_texts.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(matches.select("node", "root")), "node", "left")
        .selectExpr(
            "content", "nvl(root, node) AS root", "nvl(links, 0) + copies - 1 AS links"
        )
    )
    return doc_signatures.join(text_classes, "content", "left").selectExpr(
        "doc_id", "nvl(root, doc_id) AS class_id", "nvl(links, 0) AS n_links"
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id` and `class_id` as in `near_duplicate_classes`, without counting links.

    This makes the cost of a near-duplicate group linear in its size rather than quadratic. Only a
    text that shares a bucket with the group but did not connect to it is compared with every member.
    """
    doc_signatures, distinct_texts = _compute_signatures(docs, similarity)
    candidates, bodies = _refine_candidates(
        _find_candidates(distinct_texts, similarity), docs, similarity
    )

    def find_edges(members: DataFrame) -> DataFrame:
        return _findings(members, bodies, similarity).select("node", "root")

    initial_components = connected_components(
        find_edges(_build_pivot_tiles(candidates, similarity))
    )
    remaining_edges = find_edges(
        _assign_tiles(
            _regroup_large_components(candidates, initial_components, similarity),
            similarity,
        )
    )
    components = connected_components(initial_components.union(remaining_edges))
    text_classes = distinct_texts.join(components, "node", "left").selectExpr(
        "content", "nvl(root, node) AS root"
    )
    return doc_signatures.join(text_classes, "content", "left").selectExpr(
        "doc_id", "nvl(root, doc_id) AS class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate each class to one row with its smallest id. Rows with a null id are all kept."""
    id_counts = (
        near_duplicate_groups(docs, similarity).groupBy("doc_id", "class_id").count()
    )
    duplicate_ids = checkpoint_with_file_packing(
        id_counts.where("doc_id != class_id OR count > 1")
    )

    def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
        lookup = lookups.broadcast_by_count(
            ids.selectExpr("doc_id AS listed_id"), ids.count()
        )
        return docs.join(lookup, docs["doc_id"] == lookup["listed_id"], how)

    unique_docs = join_on_ids(duplicate_ids, "left_anti")
    repeated_root_ids = duplicate_ids.where("doc_id = class_id")
    if repeated_root_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_ids(repeated_root_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")


def _compute_signatures(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return signatures per document and per distinct text, whose smallest id becomes its `node`."""
    signatures = with_signature(
        _drop_null_ids(docs), similarity.gram_words, similarity.banding()
    )
    doc_signatures = checkpoint_with_file_packing(signatures)
    return doc_signatures, checkpoint_with_file_packing(
        doc_signatures.dropna(subset="content")
        .groupBy("content", "n_bytes", "bands")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )


def _home_key(head_column: str, connected: bool) -> Column:
    """Build the key of a home group (texts split into cells together), flagged if all are connected."""
    return F.struct(
        F.col(head_column).alias("head"), F.lit(connected).alias("connected")
    )


def _find_candidates(distinct_texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return texts that share `buckets`, with `home` keyed by the smallest node of their largest bucket.

    The `crowds` column lists each text's hot buckets: those with more than `min_cell_texts` texts.
    """
    node_buckets = distinct_texts.select("node", F.explode("bands").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("head")
    )
    collisions = node_buckets.join(
        checkpoint_with_file_packing(bucket_stats.where("size > 1")), "bucket"
    )
    hot_bucket = F.when(
        F.col("size") > similarity.min_cell_texts, F.struct("size", "head", "bucket")
    )
    candidates = collisions.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"),
        F.collect_list(hot_bucket).alias("crowds"),
        F.min_by(
            _home_key("head", connected=False), F.struct(-F.col("size"), "head")
        ).alias("home"),
    )
    return checkpoint_with_file_packing(
        candidates.join(distinct_texts.select("node", "copies", "n_bytes"), "node")
    )


def _fetch_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one text per candidate, even if its source row is duplicated.

    If the candidate ids are few enough to broadcast, non-candidate texts are not shuffled.
    """
    doc_texts = _drop_null_ids(docs).toDF("node", "text")
    if candidates.count() <= lookups.BROADCAST_ROWS:
        doc_texts = doc_texts.join(
            F.broadcast(candidates.select("node")), "node", "left_semi"
        )
    node_texts = doc_texts.groupBy("node").agg(F.min("text").alias("text"))
    return candidates.select("node", "copies").join(node_texts, "node")


def _refine_candidates(
    candidates: DataFrame, docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Split hot buckets by prefix filter; return the remaining candidates and all candidate texts."""
    bodies = checkpoint_with_file_packing(_fetch_candidate_texts(candidates, docs))
    hot_candidates = candidates.where(_HAS_HOT_BUCKETS)
    if hot_candidates.isEmpty():
        return candidates, bodies
    hot_texts = bodies.join(hot_candidates, "node", "left_semi").select("node", "text")
    clusters = find_candidate_clusters(
        hot_texts, similarity.gram_words, similarity.threshold
    )
    sub_buckets = F.transform(
        "crowds.bucket", lambda bucket: F.xxhash64(bucket, F.coalesce("root", "node"))
    )
    bands = F.concat(F.array_except("buckets", "crowds.bucket"), sub_buckets)
    rebucketed = checkpoint_with_file_packing(
        candidates.join(clusters, "node", "left").withColumn("bands", bands)
    )
    return _find_candidates(rebucketed, similarity), bodies


def _assign_cells(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Hash-partition each home group into cells, based on its text count and total bytes."""
    text_count = F.count("*")
    total_bytes = F.sum("n_bytes")
    num_cells = F.greatest(
        F.least(F.ceil(text_count / similarity.min_cell_texts), F.lit(_SPREAD_CELLS)),
        F.ceil(text_count / similarity.max_cell_texts),
        F.ceil(total_bytes / similarity.max_cell_bytes),
    )
    cell_counts = checkpoint_with_file_packing(
        candidates.groupBy("home").agg(num_cells.alias("cells"))
    )
    cell_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "cells"))
    return candidates.join(cell_counts, "home").withColumn("cell", cell_id)


def _build_pivot_tiles(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Build one tile per cell of hot-bucket texts, adding the pivots of the cell's home group.

    Pivots are hash-sampled from all texts in a bucket, regardless of home group. They therefore
    connect both the cells within a home group and the home groups of a near-duplicate group.
    Long texts are sampled less often.
    """
    hot_candidates = candidates.where(_HAS_HOT_BUCKETS)
    cells = _assign_cells(hot_candidates, similarity).select(
        "home.head", "cell", "node"
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64("node"), 1) / 2.0**63
    num_pivots = F.least(
        F.lit(_NUM_PIVOTS), F.ceil(similarity.max_cell_bytes / F.col("n_bytes"))
    )
    pivot_buckets = F.filter(
        "crowds", lambda bucket: hash_fraction * bucket["size"] < num_pivots
    )
    pivots = hot_candidates.select(
        "node", F.explode(F.array_distinct(pivot_buckets["head"])).alias("head")
    )
    members = cells.unionByName(pivots.join(cells.drop("node").distinct(), "head"))
    return members.selectExpr("cell AS low_cell", "cell AS high_cell", "cell", "node")


def _regroup_large_components(
    candidates: DataFrame, components: DataFrame, similarity: Similarity
) -> DataFrame:
    """Move each component larger than a cell into its own home group, flagged as connected."""
    component_sizes = components.groupBy("root").count()
    large_components = checkpoint_with_file_packing(
        component_sizes.where(F.col("count") >= similarity.min_cell_texts)
    )
    members = components.join(large_components, "root").unionByName(
        large_components.withColumn("node", F.col("root"))
    )
    new_home_keys = members.select(
        "node", _home_key("root", connected=True).alias("new_home")
    )
    regrouped = candidates.join(new_home_keys, "node", "left")
    return checkpoint_with_file_packing(
        regrouped.selectExpr(
            "node", "buckets", "n_bytes", "nvl(new_home, home) AS home"
        )
    )


def _assign_tiles(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign candidates to tiles so that each candidate pair is compared in exactly one tile.

    A tile is a pair of cells, and holds the texts of each cell that share a bucket with the other.
    Cells within a connected home group need no comparison. Cells are joined through their home
    groups, so those pairs are never generated.
    """
    # Grouping by `home` too would make Spark reuse the join's shuffle: one task per whole home group.
    bucket_cells = checkpoint_with_file_packing(
        _assign_cells(candidates, similarity)
        .select("node", "home", "cell", F.explode("buckets").alias("bucket"))
        .groupBy("bucket", "cell")
        .agg(F.min("home").alias("home"), F.collect_list("node").alias("members"))
    )
    other_cells = bucket_cells.selectExpr(
        "bucket", "home AS other_home", "cell AS other"
    )
    return (
        bucket_cells.join(other_cells.drop("other").distinct(), "bucket")
        .where("home != other_home OR NOT home.connected")
        .join(other_cells, ["bucket", "other_home"])
        .where("cell != other OR size(members) > 1")
        .groupBy("cell", "other")
        .agg(F.array_distinct(F.flatten(F.collect_list("members"))).alias("members"))
        .selectExpr(
            "least(cell, other) AS low_cell",
            "greatest(cell, other) AS high_cell",
            "cell",
            "explode(members) AS node",
        )
    )


def _findings(
    members: DataFrame, bodies: DataFrame, similarity: Similarity
) -> DataFrame:
    tiles = repartition_by_keys(members.join(bodies, "node"), *_TILE_KEY).groupBy(
        *_TILE_KEY
    )
    matches = tiles.applyInArrow(
        lambda tile: _verified(tile, similarity), _LINKS_SCHEMA
    )
    return checkpoint_with_file_packing(matches)


def _verified(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return each linked text's component root and link count in a tile, counting neighbours' copies."""
    nodes, first_indices = np.unique(tile["node"].to_numpy(), return_index=True)
    cell_ids, copies = (
        tile[name].to_numpy()[first_indices] for name in ("cell", "copies")
    )
    low_cell, high_cell = (tile[name][0].as_py() for name in _TILE_KEY)
    left = np.flatnonzero(cell_ids == low_cell)
    right = np.flatnonzero(cell_ids == high_cell)
    ngram_ids, text_indices = _build_ngram_index(
        Words.of(tile["text"].take(first_indices)), similarity.gram_words
    )
    set_sizes = np.bincount(text_indices, minlength=len(nodes))
    intersections = _count_intersections(ngram_ids, text_indices, left, right)
    is_linked = (
        intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
        >= similarity.threshold
    )
    left_matches, right_matches = np.nonzero(
        np.triu(is_linked, 1) if low_cell == high_cell else is_linked
    )
    src = np.concatenate((left[left_matches], right[right_matches]))
    dst = np.concatenate((right[right_matches], left[left_matches]))
    links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = nodes[_component_roots(len(nodes), src, dst)]
    return pa.table(
        {"node": nodes[links > 0], "root": roots[links > 0], "links": links[links > 0]}
    )


def _build_ngram_index(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index of (n-gram id, text index), sorted by n-gram. Ids are exact, not hashed."""
    padded, starts, counts = pad_for_ngrams(words, words.numbers() + 1, size)
    ngram_tokens = sliding_window_view(padded, size)[starts].ravel()
    ngram_keys = to_binary_array(
        ngram_tokens, np.arange(len(starts) + 1) * size * ngram_tokens.itemsize
    )
    ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    pairs = np.sort(ngram_ids * len(counts) + np.repeat(np.arange(len(counts)), counts))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(counts))


def _count_intersections(
    ngram_ids: np.ndarray, text_indices: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each pair of different left and right texts."""
    num_texts = text_indices.max() + 1
    is_shared = np.bincount(ngram_ids) > 1
    columns = (is_shared.cumsum() - 1)[ngram_ids][is_shared[ngram_ids]]
    text_indices = text_indices[is_shared[ngram_ids]]
    num_shared = np.count_nonzero(is_shared)
    chunk_width = max(min(_MATRIX_ENTRIES // num_texts, num_shared), 1)
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, num_shared, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((num_texts, chunk_width), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def _component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of `count` nodes over the given edges."""
    roots = np.arange(count)
    while True:
        new_roots = roots.copy()
        np.minimum.at(new_roots, roots[src], roots[dst])
        new_roots = new_roots[new_roots]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots
