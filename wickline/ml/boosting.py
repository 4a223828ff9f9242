"""Train multiple gradient-boosted tree ensembles in shared passes over their binned data.

Each tree level depends on the previous level's histograms, so a model needs one Spark job per
level per tree. Each job is shared by all models and has a single stage with at most one task per
core. The data stays cached on the executors; the driver collects only histograms to choose splits.
"""

import math
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import count, tee
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wickline.ml import draws, histograms
from wickline.ml.binning import BinnedDataset
from wickline.ml.histograms import Histogram, Level, Split, Tree
from wickline.schemas import FEATURES
from wickline.settings import Boosting

# Intervals, in passes, for adding completed trees to the cached margins and for checkpointing the
# margins. Checkpointing limits how many trees must be reapplied after an executor is lost.
_CACHE_PASSES, _CHECKPOINT_PASSES = 24, 240


class TrainingProblem(NamedTuple):
    """Training data, hyperparameters and minimum rows per leaf for one model."""

    rows: BinnedDataset
    boosting: Boosting
    leaf_rows: int

    def weight(self, round_no: int) -> float:
        return float(self.boosting.learning_rate) if round_no else 1.0


@dataclass
class Node:
    """Residual statistics for a tree node. The sum of squares is not computed at the last level."""

    total: float
    rows: float
    squares: float = math.nan
    split: Split | None = None
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return self.total / max(self.rows, 1)

    @property
    def variance(self) -> float:
        return (self.squares - self.total * self.mean) / max(self.rows, 1)


def train_ensembles(
    problems: Sequence[TrainingProblem], rows_per_task: int
) -> list[list[list[Node]]]:
    """Train one ensemble per problem and return the nodes, indexed by model and then by tree."""
    spark = problems[0].rows.lots.sparkSession
    block_sizes = [problem.rows.sizes for problem in problems]
    num_masks = max(
        problem.boosting.trees + max(problem.rows.sizes) for problem in problems
    )
    max_block_size = max(max(sizes.values()) for sizes in block_sizes)
    get_row_masks = cache(
        partial(draws.drawn_rows, spark, lines=num_masks, length=max_block_size)
    )
    get_feature_subsets = cache(
        lambda seed, fraction: tee(
            draws.sample_feature_subsets(spark, seed, fraction), 1
        )[0]
    )
    models, pending_trees = [[] for _ in problems], {
        model_id: [] for model_id in range(len(problems))
    }

    def train_model(
        model_id: int, problem: TrainingProblem
    ) -> Generator[Level, list[Histogram], None]:
        seed = problem.boosting.seed
        boosting = problem.boosting
        row_masks = get_row_masks(seed, boosting.row_share)
        for round_no in range(boosting.trees):
            _, feature_subsets = tee(
                get_feature_subsets(seed + round_no, boosting.feature_share)
            )
            nodes = yield from _grow_tree(problem, round_no, row_masks, feature_subsets)
            margin_updates = [problem.weight(round_no) * node.mean for node in nodes]
            models[model_id].append(nodes)
            pending_trees[model_id].append(Tree(_splits_by_node(nodes), margin_updates))

    trainers = [train_model(*pair) for pair in enumerate(problems)]
    levels = dict(enumerate(map(next, trainers)))
    num_tasks = math.ceil(
        sum(sum(sizes.values()) for sizes in block_sizes) / rows_per_task
    )
    cached_rdds = [
        _cache_blocks(
            _build_row_blocks(
                problems, min(num_tasks, spark.sparkContext.defaultParallelism)
            )
        )
    ]
    try:
        for pass_no in count(1):
            histogram_rdd = cached_rdds[-1].mapPartitions(
                partial(histograms.level_histograms, levels, pending_trees)
            )
            totals = histograms.sum_histograms(histogram_rdd.collect())
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for model_id, level in list(levels.items()):
                try:
                    levels[model_id] = trainers[model_id].send(
                        [totals[model_id, node] for node in level.nodes]
                    )
                except StopIteration:
                    del levels[model_id], pending_trees[model_id]
            if not levels:
                return models
            if pass_no % _CACHE_PASSES == 0:
                cached_rdds.append(
                    _cache_blocks(
                        cached_rdds[-1].map(partial(histograms.advanced, pending_trees))
                    )
                )
                pending_trees = {model_id: [] for model_id in levels}
            if pass_no % _CHECKPOINT_PASSES == 0:
                cached_rdds[-1].checkpoint()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _cache_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _build_row_blocks(problems: Sequence[TrainingProblem], num_partitions: int) -> RDD:
    """Build an RDD of `RowBlock` fields, using plain tuples to avoid caching copies of the class."""

    def unpack_block(row: Row) -> tuple:
        matrix = np.frombuffer(row.lines, np.uint8).reshape(len(FEATURES) + 1, -1)
        signed_labels = 2 * matrix[-1].astype(np.int8) - 1
        return (
            row.fit,
            row.lot,
            matrix[:-1],
            signed_labels,
            np.zeros(len(signed_labels)),
        )

    block_dfs = (
        problem.rows.lots.withColumn("fit", F.lit(model_id))
        for model_id, problem in enumerate(problems)
    )
    return (
        reduce(DataFrame.union, block_dfs)
        .coalesce(num_partitions)
        .rdd.map(unpack_block)
    )


def _splits_by_node(nodes: Sequence[Node]) -> dict[int, Split]:
    return {node_id: node.split for node_id, node in enumerate(nodes) if node.split}


def _grow_tree(
    problem: TrainingProblem,
    round_no: int,
    drawn: Broadcast,
    feature_subsets: Iterator[list[int]],
) -> Generator[Level, list[Histogram], list[Node]]:
    """Grow a tree level by level, yielding each `Level` and receiving its histograms.

    Only the smaller child of each split is aggregated; its sibling's histogram is derived by
    subtraction from the parent's.
    """
    make_level = partial(
        Level, round_no, width=max(map(len, problem.rows.limits)) + 1, drawn=drawn
    )
    (root_hist,) = yield make_level({}, [0])
    nodes, node_hists = [_node_from_bin(root_hist[0].sum())], {0: root_hist}
    for depth in count(1):
        parent_hists = {}
        for node_id, histogram in reversed(node_hists.items()):
            node = nodes[node_id]
            node.squares = float(histogram[-1, 0].real)
            if node_id and abs(node.variance) < np.finfo(float).eps:
                continue
            if best_split := _find_best_split(
                histogram, next(feature_subsets), problem.leaf_rows
            ):
                feature, last_bin, node.gain, *children = best_split
                node.split, parent_hists[len(nodes)] = (
                    Split(feature, last_bin, len(nodes)),
                    histogram,
                )
                nodes += children
        if depth == problem.boosting.max_depth or not parent_hists:
            return nodes
        smaller_ids = [
            left + (nodes[left + 1].rows < nodes[left].rows) for left in parent_hists
        ]
        smaller_hists = yield make_level(_splits_by_node(nodes), smaller_ids)
        node_hists = {
            child: (
                hist
                if child == smaller_id
                else histograms.subtract_histogram(parent_hist, hist)
            )
            for (left, parent_hist), smaller_id, hist in zip(
                parent_hists.items(), smaller_ids, smaller_hists, strict=True
            )
            for child in (left, left + 1)
        }


def _node_from_bin(bin_stats: complex) -> Node:
    return Node(float(bin_stats.real), float(bin_stats.imag))


def _find_best_split(
    histogram: Histogram, feature_subset: list[int], min_leaf_rows: int
) -> tuple[int, int, float, Node, Node] | None:
    """Find the split with the largest variance reduction.

    Returns (feature, last left bin, gain, left child, right child), or None if no valid split
    reduces the variance.
    """
    left = histogram[feature_subset].cumsum(axis=1)
    right = left[:, -1:] - left
    mean_diff = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
        right.imag, 1
    )
    gains = (
        left.imag
        * right.imag
        * mean_diff**2
        * (np.minimum(left.imag, right.imag) >= min_leaf_rows)
    )
    best = subset_index, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[best] <= 0:
        return None
    gain = float(gains[best] / left[subset_index, -1].imag ** 2)
    return (
        feature_subset[subset_index],
        last_bin,
        gain,
        _node_from_bin(left[best]),
        _node_from_bin(right[best]),
    )
