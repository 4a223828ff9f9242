"""Mitigate skew by splitting series that are too long for one task into consecutive segments."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.clock import MINUTE, period_index
from wickline.operators.lookups import broadcast_if_small, split_by_keys, try_broadcast
from wickline.sources.folders import checkpoint

SEGMENT = "_segment"

SEGMENT_ROWS_SETTING = "spark.wickline.segmentRows"
DEFAULT_SEGMENT_ROWS = 100_000

# Each tree-reduction level merges 2^6 adjacent groups from the previous level.
_GROUPING_BITS = 6


class SegmentLayout(NamedTuple):
    """Short series, plus any long series with a `SEGMENT` number that increases in sort order.

    Within one series, no two segment numbers differ by more than `extent`.
    """

    short: DataFrame
    long: DataFrame | None = None
    extent: int = 0


def get_max_segment_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows a task processes from one series."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before compute-heavy work that Spark would underestimate from data size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def segment_long_series(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    span: Column | None = None,
) -> SegmentLayout:
    """Count the rows in each series and split those over the row limit into segments.

    A long series is first split by `span`, which needs no shuffle. The default is a time interval
    in which one-minute bars reach a third of the limit. Spans that still exceed the limit, due to
    duplicates or a burst of data, are range-partitioned.
    """
    limit = get_max_segment_rows(rows.sparkSession)
    if span is None:
        span = period_index(order[0], max(limit // 3, 1) * MINUTE)
    span_counts = rows.groupBy(*keys, span.alias(SEGMENT)).agg(
        F.count("*").alias("span_size")
    )
    series_stats = span_counts.groupBy(*keys).agg(
        F.sum("span_size").alias("size"),
        F.max("span_size").alias("fullest"),
        (F.max(SEGMENT) - F.min(SEGMENT)).alias("extent"),
    )
    long_series_stats = series_stats.where(f"size > {limit}")
    long_keys = try_broadcast(long_series_stats)
    if long_keys is None:
        # Segmenting every series is cheaper than a shuffle just to separate out the long ones.
        short_df = rows.limit(0)
        long_df = rows
        long_keys = long_series_stats
    elif long_keys.isEmpty():
        return SegmentLayout(rows)
    else:
        long_df, short_df = split_by_keys(rows, long_keys.select(*keys))
    extent, max_span_size = long_keys.agg(F.max("extent"), F.max("fullest")).first()
    layout = SegmentLayout(
        short_df, long_df.withColumn(SEGMENT, span.cast("bigint")), extent
    )
    return (
        _cut_crowded_spans(layout, keys, order, limit)
        if max_span_size > limit
        else layout
    )


def tree_reduce_groupings(extent: int, rows_per_group: int, limit: int) -> list[Column]:
    """Return a grouping expression for each level of a tree reduction over a long series.

    Each group is reduced to `rows_per_group` rows. The first level groups by segment. After the
    last level, the remaining rows of a series fit in one task.
    """
    groupings, shift = [F.col(SEGMENT)], 0
    while extent >> shift > max(limit // max(rows_per_group, 1), 2**_GROUPING_BITS):
        shift += _GROUPING_BITS
        groupings.append(F.shiftright(SEGMENT, shift))
    return groupings


def _find_oversized_groups(
    rows: DataFrame, columns: Sequence[str], limit: int
) -> DataFrame:
    return (
        rows.groupBy(*columns).agg(F.count("*").alias("size")).where(f"size > {limit}")
    )


def _cut_crowded_spans(
    layout: SegmentLayout, keys: Sequence[str], order: Sequence[str], limit: int
) -> SegmentLayout:
    span_keys = [*keys, SEGMENT]
    oversized_spans = broadcast_if_small(
        _find_oversized_groups(layout.long, span_keys, limit)
    )
    num_partitions = 2 * oversized_spans.agg(F.sum("size")).first()[0] // limit
    segment_offset = F.col(SEGMENT) * num_partitions
    # Deduplicate before the shuffle. Checkpointing keeps the sampled range boundaries stable.
    repartitioned_df = checkpoint(
        layout.long.join(oversized_spans, span_keys, "left_semi")
        .distinct()
        .repartitionByRange(num_partitions, *keys, *order)
        .withColumn(SEGMENT, segment_offset + F.spark_partition_id())
    )
    remaining_df = layout.long.join(oversized_spans, span_keys, "left_anti").withColumn(
        SEGMENT, segment_offset
    )
    return SegmentLayout(
        layout.short,
        remaining_df.unionByName(repartitioned_df),
        (layout.extent + 1) * num_partitions,
    )
