"""Exact top-k inner product search using tiled matrix multiplication and a tree reduction."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import lengths_to_offsets
from wickline.settings import require_positive

MAX_SCORE = (1 << 63) - 1

# Scores are negated so that an ascending sort puts the best first and breaks ties by smaller id.
_TOP_K_SCHEMA = (
    "query_id bigint, node bigint, top array<struct<negated:bigint, vec_id:bigint>>"
)
_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TilingConfig:
    """Tile sizes: a task scores about `block_queries` queries against `shard_vectors` candidates.

    Larger tiles need more memory and shuffle less. Each merge combines `fan_in` top-k lists.
    """

    block_queries: int = 16_384
    shard_vectors: int = 16_384
    fan_in: int = 32

    def __post_init__(self) -> None:
        require_positive("block_queries", self.block_queries)
        require_positive("shard_vectors", self.shard_vectors)
        require_positive("fan_in less one", self.fan_in - 1)


def quantise_vector(vector: Column, scale: int) -> Column:
    """Quantise each component to `floor(scale * x)`; return null if any is null, NaN or infinite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to `k` candidates per query by highest inner product, breaking ties by smaller id.

    Both inputs have `vec_id` and an integer `vector`; other columns are ignored. The result has
    `query_id`, a one-based `rank`, `vec_id` and `score`. Scores are exact. If the absolute value of
    a top-k score exceeds `MAX_SCORE`, the search fails instead of rounding it.

    Rows with a null id, vector or component are dropped. Rows with the same id must be exact
    duplicates, and count once. Shorter vectors are zero-padded. If either input is empty, so is
    the result.
    """
    require_positive("k", k)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_blocks = max(math.ceil(queries.count() / tiling.block_queries), 1)
    num_shards = max(math.ceil(candidates.count() / tiling.shard_vectors), 1)

    def search(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, tile_key[1].as_py(), k, exclude_self)

    top_k_lists = (
        _assign_tiles(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _assign_tiles(candidates, "shard", num_shards, "block", num_blocks).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(search, _TOP_K_SCHEMA)
    )
    num_nodes = num_shards
    while num_nodes > 1:
        parent = F.expr(f"node div {tiling.fan_in}").alias("node")
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)
        top_k_lists = top_k_lists.groupBy("query_id", parent).agg(merged.alias("top"))
        num_nodes = math.ceil(num_nodes / tiling.fan_in)
    return top_k_lists.select("query_id", F.posexplode("top")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.negated AS score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.dropna().where(~F.exists("vector", lambda x: x.isNull()))


def _assign_tiles(
    df: DataFrame,
    bucket_axis: str,
    num_buckets: int,
    replica_axis: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows along one axis of the tile grid and replicate them along the other."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
    replica = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_replicas - 1)))
    return df.select(
        "vec_id", "vector", bucket.alias(bucket_axis), replica.alias(replica_axis)
    )


def _to_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors truncated or padded to `width`."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    vectors = table["vector"].take(first_indices)
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    in_bounds = (
        np.arange(len(components))
        - np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
        < width
    )
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = components[in_bounds]
    return ids, matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that computes these inner products without rounding or overflow."""
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    bound = math.prod(max_abs) * left.shape[1]
    return np.float64 if bound < 1 << 53 else np.int64 if bound <= MAX_SCORE else object


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores, best first, without a full sort."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    is_selected = scores > cutoff
    is_tied = scores == cutoff
    remaining_slots = k - is_selected.sum(axis=1, keepdims=True)
    is_selected |= is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    columns = np.nonzero(is_selected)[1].reshape(-1, k)
    order = np.argsort(
        -np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1)


def _search_tile(
    block: pa.Table, shard: pa.Table, node: int, k: int, exclude_self: bool
) -> pa.Table:
    max_lengths = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    width = min(length or 0 for length in max_lengths)
    (query_ids, queries), (ids, vectors) = _to_matrix(block, width), _to_matrix(
        shard, width
    )
    dtype = _select_exact_dtype(queries, vectors)
    queries = queries.astype(dtype)
    vectors = vectors.astype(dtype)
    fetch_k = min(k + exclude_self, len(ids))
    match_ids = np.empty((len(query_ids), fetch_k), np.int64)
    scores = np.empty(match_ids.shape, dtype)
    batch_size = max(_SCORES_PER_BATCH // max(len(ids), 1), 1)
    for start in range(0, len(query_ids) if fetch_k else 0, batch_size):
        batch = slice(start, start + batch_size)
        products = queries[batch] @ vectors.T
        columns = _top_k_indices(products, fetch_k)
        match_ids[batch], scores[batch] = ids[columns], np.take_along_axis(
            products, columns, axis=1
        )
    keep_mask = (match_ids != query_ids[:, None]) | (not exclude_self)
    keep_mask &= keep_mask.cumsum(axis=1) <= k
    if np.abs(scores[keep_mask]).max(initial=0) > MAX_SCORE:
        raise OverflowError(
            "An inner product does not fit in 64 bits; use a smaller scale"
        )
    negated_scores = -scores[keep_mask].astype(np.int64)
    entries = pa.StructArray.from_arrays(
        [negated_scores, match_ids[keep_mask]], ["negated", "vec_id"]
    )
    top_k_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask.sum(axis=1)), entries
    )
    return pa.table(
        {
            "query_id": query_ids,
            "node": np.full(len(query_ids), node),
            "top": top_k_lists,
        }
    )
