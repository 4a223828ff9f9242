"""Bin training rows to one byte per feature and pack them into blocks for vectorised processing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.ml.draws import sample_for_quantiles
from wickline.schemas import FEATURES
from wickline.sources.folders import checkpoint

# Match MLlib's decision tree defaults.
_BINS = 32
_QUANTILE_ROWS = 10_000


class BinnedDataset(NamedTuple):
    """A DataFrame with one row per block, upper bin edges per feature, and row counts per block."""

    lots: DataFrame
    limits: list[np.ndarray]
    sizes: dict[int, int]


def bin_features(partitioned_df: DataFrame, seed: int) -> BinnedDataset:
    """Bin each partition into one block. Features must be finite and labels must be 0 or 1."""
    double_cols = (F.col(name).cast("double") for name in (*FEATURES, "label"))
    train_df = checkpoint(
        partitioned_df.select(*double_cols, F.spark_partition_id().alias("lot"))
    )
    block_sizes = dict(train_df.groupBy("lot").count().collect())
    total_rows = sum(block_sizes.values())
    if not total_rows:
        raise ValueError("No train row is left to fit on; raise max_train_rows")
    fraction = min(_QUANTILE_ROWS / total_rows, 1.0)
    sample = sample_for_quantiles(train_df, fraction, seed).toArrow()
    bin_edges = [
        _compute_bin_edges(sample[name].to_numpy(), fraction * total_rows)
        for name in FEATURES
    ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            block = pa.Table.from_batches(batch_list)
            *columns, labels = (block[name].to_numpy() for name in (*FEATURES, "label"))
            if not (np.isfinite(columns).all() and np.isin(labels, (0, 1)).all()):
                raise ValueError(
                    "Train rows need finite features and a label of 0 or 1"
                )
            matrix = np.array(
                [*map(np.searchsorted, bin_edges, columns), labels], np.uint8
            )
            yield pa.record_batch(
                {"lot": [block["lot"][0].as_py()], "lines": [matrix.tobytes()]}
            )

    return BinnedDataset(
        train_df.mapInArrow(pack_partition, "lot bigint, lines binary"),
        bin_edges,
        block_sizes,
    )


def _compute_bin_edges(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return midpoint edges for equal-frequency bins, zero-padding the sample to `expected_size`."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 0.5:
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    bin_edges = []
    target = expected_size / _BINS
    cum_counts = np.cumsum(counts).tolist()
    for midpoint, count, next_count in zip(
        midpoints, cum_counts[:-1], cum_counts[1:], strict=True
    ):
        if abs(count - target) < abs(next_count - target):
            bin_edges.append(midpoint)
            target += expected_size / _BINS
    return np.array(bin_edges)
