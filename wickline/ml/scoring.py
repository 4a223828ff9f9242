"""Vectorized scoring of a tree ensemble over Arrow batches.

MLlib traverses every tree row by row. Here each batch is converted to one array of bin indices per
feature, as in training, so each split is evaluated with a single vectorized comparison.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.decisions import MIN_PROBABILITY
from wickline.ml.histograms import Split, Tree, assign_leaves

# A model's debug string lists each tree's nodes depth first, with values at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Ensemble(NamedTuple):
    """A model's ordered feature names, the split thresholds of each feature, and its trees."""

    features: list[str]
    limits: list[list[float]]
    trees: list[Tree]

    @classmethod
    def of(cls, model) -> Ensemble:
        """Build an ensemble from a fitted or loaded classifier `PipelineModel`."""
        assembler, gbt_model = model.stages
        features = assembler.getInputCols()
        nodes = _NODE_PATTERN.findall(gbt_model.toDebugString)
        if len(nodes) != gbt_model.totalNumNodes:
            raise ValueError(
                "Only trees that split on continuous features can be applied"
            )
        threshold_sets = [set() for _ in features]
        for feature, threshold, _ in nodes:
            if feature:
                threshold_sets[int(feature)].add(float(threshold))
        thresholds = list(map(sorted, threshold_sets))
        node_iter = iter(nodes)
        return cls(
            features,
            thresholds,
            [
                _parse_tree(node_iter, thresholds, weight)
                for weight in gbt_model.treeWeights
            ],
        )

    def inputs(self) -> list[Column]:
        return [F.col(name).cast("double") for name in self.features]

    def margins(self, inputs: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the cumulative margin (half the log odds of label 1) after each tree."""
        values = [column.to_numpy(zero_copy_only=False) for column in inputs]
        if np.isnan(values).any():
            raise ValueError("Rows with a null or NaN feature cannot be scored")
        dtype = np.min_scalar_type(max(map(len, self.limits)))
        bins = np.array(list(map(np.searchsorted, self.limits, values)), dtype)
        margin = 0.0
        for splits, leaf_values in self.trees:
            margin = margin + np.take(leaf_values, assign_leaves(splits, bins))
            yield margin

    def probability(self) -> Column:
        """Return a column with the full ensemble's predicted probability of label 1."""

        @F.arrow_udf("double")
        def probability(*inputs: pa.Array) -> pa.Array:
            (margin,) = deque(self.margins(inputs), maxlen=1)
            return pa.array(1 - 1 / (1 + np.exp(2 * margin)))

        return probability(*self.inputs())

    def summed_losses(self, df: DataFrame) -> DataFrame:
        """Return the total log `loss` after each boosting `round_no`. Requires a `label` column."""
        max_loss = -np.log(MIN_PROBABILITY)
        rounds = np.arange(len(self.trees)) + 1

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(rounds))
            for batch in batches:
                *inputs, labels = batch.columns
                margin_scale = 2.0 - 4 * labels.to_numpy()
                losses = (
                    np.log1p(np.exp(margin_scale * margin))
                    for margin in self.margins(inputs)
                )
                totals += [np.minimum(loss, max_loss).sum() for loss in losses]
            yield pa.record_batch({"round_no": rounds, "loss": totals})

        input_df = df.select(*self.inputs(), "label")
        partition_losses = input_df.mapInArrow(
            sum_partition_losses, "round_no bigint, loss double"
        )
        return partition_losses.groupBy("round_no").agg(F.sum("loss").alias("loss"))


def _parse_tree(
    nodes: Iterator[tuple[str, str, str]], thresholds: list[list[float]], weight: float
) -> Tree:
    """Parse the next tree, consuming its nodes from the depth-first iterator."""
    splits, leaf_values, stack = {}, [0.0], [0]
    while stack:
        node_id, (feature, threshold, prediction) = stack.pop(), next(nodes)
        if prediction:
            leaf_values[node_id] = weight * float(prediction)
        else:
            left = len(leaf_values)
            splits[node_id] = Split(
                int(feature), thresholds[int(feature)].index(float(threshold)), left
            )
            leaf_values += 0.0, 0.0
            stack += left + 1, left
    return Tree(splits, leaf_values)
