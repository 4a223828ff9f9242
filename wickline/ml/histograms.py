"""Executor-side aggregation of residuals by node, feature and bin for each boosting pass."""

import gc
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast

# A node's residuals by feature and bin, with the sum of squares repeated across an extra last row.
# Each cell stores the sum (real part) and the count (imaginary part), so one addition updates both.
Histogram = np.ndarray

# GC object count threshold: well above what a pass creates, well below what library imports create.
_LIBRARY_OBJECTS = 10_000

# Larger than the peak array memory of a pass.
_SCRATCH_BYTES = 16 << 20


class Split(NamedTuple):
    """A split sending rows with bin <= `last_bin` to node `left` and the rest to `left + 1`."""

    feature: int
    last_bin: int
    left: int


class Tree(NamedTuple):
    """Splits keyed by node ID (the root is 0), and each node's margin update when it is a leaf."""

    splits: dict[int, Split]
    steps: list[float]


class RowBlock(NamedTuple):
    """A block of one model's training rows: bin indices per feature, -1/1 labels and margins."""

    fit: int
    number: int
    bins: np.ndarray
    sign: np.ndarray
    margin: np.ndarray


class Level(NamedTuple):
    """The tree nodes to compute histograms for in a pass, and the splits that route rows to them."""

    round_no: int
    splits: dict[int, Split]
    nodes: list[int]
    width: int
    drawn: Broadcast


def advanced(trees: Mapping[int, Sequence[Tree]], lot: tuple) -> tuple:
    """Return a block's fields with its model's pending trees applied to the margins."""
    model_id, block_id, bins, signed_labels, margin = lot
    return (
        model_id,
        block_id,
        bins,
        signed_labels,
        _update_margin(margin, bins, trees.get(model_id, ())),
    )


def level_histograms(
    levels: Mapping[int, Level],
    trees: Mapping[int, Sequence[Tree]],
    lots: Iterable[tuple],
) -> list[tuple[tuple, Histogram]]:
    """Aggregate block histograms by (model, node). `trees` are not yet applied to the margins."""
    _prepare_worker()
    block_histograms = (
        ((block.fit, node), histogram)
        for block in map(RowBlock._make, lots)
        if block.fit in levels
        for node, histogram in _compute_histograms(
            block, levels[block.fit], trees[block.fit]
        )
    )
    return list(sum_histograms(block_histograms).items())


def sum_histograms(
    histograms: Iterable[tuple[tuple, Histogram]],
) -> dict[tuple, Histogram]:
    totals = {}
    for key, histogram in histograms:
        totals[key] = totals.get(key, 0) + histogram
    return totals


def subtract_histogram(parent: Histogram, child: Histogram) -> Histogram:
    """Derive the sibling's histogram by subtraction, zeroing rounding error in empty bins."""
    sibling = parent - child
    sibling[:-1] *= sibling[:-1].imag > 0
    return sibling


def _prepare_worker() -> None:
    """Tune the Python worker for many short tasks. Do nothing if it is already tuned."""
    if len(gc.get_objects()) < _LIBRARY_OBJECTS:
        return
    # Workers run garbage collection after every task. Freeze library objects, since scanning them
    # takes longer than computing the histograms.
    gc.collect()
    gc.freeze()
    # The C allocator retains free memory up to twice the largest allocation freed so far. Free a
    # large buffer so each block's arrays are not returned to the OS and then page-faulted back in.
    np.empty(_SCRATCH_BYTES, np.uint8)


def _compute_histograms(
    lot: RowBlock, level: Level, trees: Sequence[Tree]
) -> Iterable[tuple[int, Histogram]]:
    packed_mask = level.drawn.value[level.round_no + lot.number]
    is_sampled = np.unpackbits(packed_mask, count=len(lot.sign)).view(bool)
    num_bins = level.width
    leaf_ids = assign_leaves(level.splits, lot.bins)
    rows_by_node = [
        np.flatnonzero(is_sampled & (leaf_ids == node)) for node in level.nodes
    ]
    row_indices = np.concatenate(rows_by_node)
    bins = lot.bins.take(row_indices, axis=1)
    residual = lot.sign.take(row_indices).astype(float)
    # The first tree fits the labels; later trees fit the negative gradient of the logistic loss.
    if level.round_no:
        margin = _update_margin(lot.margin.take(row_indices), bins, trees)
        residual = 4 * residual / (1 + np.exp(2 * residual * margin))
    # Accumulate a joint histogram per pair of features to halve the number of additions.
    pair_bins = bins[::2] * np.uint16(num_bins) + bins[1::2]
    row_stats = residual + 1j
    offsets = np.cumsum([0, *map(len, rows_by_node)])
    for node, (start, end) in zip(level.nodes, pairwise(offsets), strict=True):
        joint_hists = np.zeros((len(pair_bins), num_bins, num_bins), complex)
        for joint_hist, bin_indices in zip(joint_hists, pair_bins, strict=True):
            np.add.at(
                joint_hist.ravel(),
                bin_indices[start:end].astype(np.intp),
                row_stats[start:end],
            )
        marginals = np.stack(
            [joint_hists.sum(axis=2), joint_hists.sum(axis=1)], axis=1
        ).reshape(-1, num_bins)
        yield node, np.vstack(
            [marginals, np.full(num_bins, np.square(residual[start:end]).sum())]
        )


def _update_margin(
    margin: np.ndarray, bins: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    for splits, margin_updates in trees:
        margin = margin + np.take(margin_updates, assign_leaves(splits, bins))
    return margin


def assign_leaves(splits: Mapping[int, Split], bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf node ID, using vectorised operations on the bin arrays."""
    id_dtype = np.min_scalar_type(2 * len(splits)).type
    return (
        _assign_subtree_leaves(0, splits, bins, id_dtype)
        if splits
        else np.zeros(bins.shape[1], id_dtype)
    )


def _assign_subtree_leaves(
    node: int,
    splits: Mapping[int, Split],
    bins: np.ndarray,
    id_dtype: type[np.unsignedinteger],
) -> np.ndarray:
    if node not in splits:
        return id_dtype(node)
    feature, last_bin, left_child = splits[node]
    goes_right = (bins[feature] > last_bin).view(np.uint8)
    if left_child not in splits and left_child + 1 not in splits:
        return goes_right + id_dtype(left_child)
    left = _assign_subtree_leaves(left_child, splits, bins, id_dtype)
    right = _assign_subtree_leaves(left_child + 1, splits, bins, id_dtype)
    return left ^ (left ^ right) * goes_right
