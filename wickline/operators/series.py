"""Window functions over ordered series of any length.

A standard Spark window processes each symbol or run in one task, regardless of its size. `Series`
counts the rows first and does this only for short series. Long series are split into segments that
run in parallel, and each method combines the segments so the result matches a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.operators.batches import BatchStep, apply_batch_steps
from wickline.operators.segments import (
    SEGMENT,
    segment_long_series,
    tree_reduce_groupings,
    get_max_segment_rows,
    repartition_by_keys,
)
from wickline.sources.folders import checkpoint

POSITION = "_position"
INHERITED = "_inherited"
_GROUP = "_group"
_REMAINING = "_remaining"
_OWNED = "_owned"

Step = Callable[[DataFrame], DataFrame]
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class Rolling:
    """A window computation over at most `before` preceding and `after` following rows.

    `step` receives a DataFrame and a window spec. It must preserve all rows and pass through
    unknown columns. The `POSITION` column is the zero-based row index in the series; it is exact
    below `before`, and at least `before` otherwise. `finish` runs after all steps, so it may drop
    rows. `prepare` runs before them, receives their look-ahead, and may add columns to long series.

    `batched` implements the same step on Arrow batches. A batch-only step sends the rows to a
    Python worker, and adjacent steps that also define `batched` run in the same round trip.
    """

    step: WindowStep | None
    before: int = 0
    after: int = 0
    finish: Step = lambda df: df
    prepare: Callable[[Series, int], Series] = lambda series, _: series
    batched: BatchStep | None = None


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows of a series.

    `merge` combines the partial aggregates of two adjacent row ranges; an empty range has a null
    aggregate. `picks_last` marks the last-value aggregate, the only one that depends on row order.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    picks_last: bool = False

    def summary(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression for unsorted input."""
        if self.picks_last:
            return F.max_by(self.value, F.struct(*order))
        return self.aggregate(self.value)


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_product(value: Column | str) -> RunningAggregate:
    def multiply(left: Column, right: Column) -> Column:
        # A zero product stays zero, even if the later partial product overflows.
        one = F.lit(1.0)
        return F.when(left == 0, 0.0).otherwise(
            F.coalesce(left, one) * F.coalesce(right, one)
        )

    return RunningAggregate(value, F.product, multiply)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def previous(value: Column | str) -> RunningAggregate:
    """Return an aggregate that lags `value` by one row. `value` must not be null."""
    return RunningAggregate(
        value, F.last, lambda left, right: F.coalesce(right, left), picks_last=True
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _apply_window_steps(
    df: DataFrame, window: WindowSpec, operations: Sequence[Rolling]
) -> DataFrame:
    for _, (*adjacent_ops,) in groupby(operations, lambda op: op.batched is None):
        if all(op.step for op in adjacent_ops):
            df = reduce(lambda acc, op: op.step(acc, window), adjacent_ops, df)
        else:
            # The row-number window has already left each series contiguous and sorted.
            df = apply_batch_steps(df, [op.batched for op in adjacent_ops])
    return df


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and sorted by `order`.

    Key and order columns must not be null, and rows that tie on both must be exact duplicates.
    `whole` holds the short series. `cut` holds the long series with their segment numbers, which
    differ by at most `extent` within a series.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    cut: DataFrame | None = None
    extent: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        span: Column | None = None,
    ) -> Series:
        """Count the rows in each series and split the long series into segments.

        The count runs eagerly and reads only the key columns, so pass a stored or checkpointed
        table. `span` must increase with the sort order, and is required unless the first order
        column is a timestamp.
        """
        return cls(
            tuple(keys), tuple(order), *segment_long_series(df, keys, order, span)
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.cut is None
            else self.whole.unionByName(self.cut.drop(SEGMENT))
        )

    @property
    def columns(self) -> list[str]:
        return self.whole.columns

    @property
    def segment_keys(self) -> list[str]:
        return [*self.keys, SEGMENT]

    @property
    def series_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def segment_window(self) -> WindowSpec:
        return Window.partitionBy(*self.segment_keys).orderBy(*self.order)

    def transform(self, step: Step) -> Series:
        """Apply a row-wise transformation, which must pass through unknown columns."""
        long_df = None if self.cut is None else step(self.cut)
        return replace(self, whole=step(self.whole), cut=long_df)

    def where(self, condition: Column | str) -> Series:
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Series:
        return self.transform(lambda df: df.withColumns(columns))

    def keep(self, *columns: str) -> Series:
        """Drop all columns except the key columns, the order columns and `columns`."""
        cols_to_drop = set(self.columns) - {*self.keys, *self.order, *columns}
        return self.transform(lambda df: df.drop(*cols_to_drop))

    def settle(self) -> Series:
        """Checkpoint the long series, which `preceding` and `numbered` read twice."""
        return self if self.cut is None else replace(self, cut=checkpoint(self.cut))

    def checkpointed(self) -> Series:
        """Checkpoint all series for reuse across multiple outputs."""
        return self.transform(checkpoint)

    def expand(self, variants: Column, key: str) -> Series:
        """Explode each series into one per row of the `variants` generator, identified by `key`.

        Repartitioning on the new key spreads the variants of a series across tasks.
        """

        def explode_and_repartition(df: DataFrame) -> DataFrame:
            segment_cols = [SEGMENT] if SEGMENT in df.columns else []
            return repartition_by_keys(
                df.select("*", variants), *self.keys, key, *segment_cols
            )

        return replace(self, keys=(*self.keys, key)).transform(explode_and_repartition)

    def aggregate(self, *aggregates: Column) -> DataFrame:
        """Aggregate each series to one row. Short series need no shuffle right after a window."""
        return self.transform(lambda df: df.groupBy(*self.keys).agg(*aggregates)).rows

    def per_segment(self, step: WindowStep) -> Series:
        """Apply a window step to each short series and each segment independently."""
        long_df = None if self.cut is None else step(self.cut, self.segment_window)
        return replace(self, whole=step(self.whole, self.series_window), cut=long_df)

    def drop_repeats(self) -> Series:
        """Deduplicate rows using the same shuffle and sort as subsequent windows."""

        def deduplicate(df: DataFrame, window: WindowSpec) -> DataFrame:
            is_first = F.row_number().over(window) == F.rank().over(window)
            return df.withColumn(_OWNED, is_first).where(_OWNED).drop(_OWNED)

        return self.per_segment(deduplicate)

    def latest(self, count: int, rank_col: str) -> Series:
        """Return the latest `count` distinct rows of each series, with the newest ranked 1.

        Ranking runs before deduplication so Spark can discard old rows ahead of the shuffle.
        """

        def select_latest(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(F.desc, self.order)
            )
            ranked_df = df.withColumn(rank_col, F.dense_rank().over(window))
            return ranked_df.where(F.col(rank_col) <= count).distinct()

        latest_df = select_latest(self.whole, self.keys)
        if self.cut is not None:
            candidates = self.cut
            for grouping in self._groupings(count):
                candidates = select_latest(
                    candidates.withColumn(_GROUP, grouping), [*self.keys, _GROUP]
                )
            latest_df = latest_df.unionByName(
                select_latest(candidates.drop(SEGMENT, _GROUP), self.keys)
            )
        return Series(self.keys, self.order, latest_df)

    def rolling(self, *operations: Rolling) -> Series:
        """Apply bounded window operations in sequence, sharing one shuffle and sort.

        Interior rows have their full window frame within their segment. The other rows are
        recomputed in a series containing only segment boundary rows, which gives them the correct
        frame regardless of segment length or gaps between segments. If that series is still too
        long, it is split into groups of segments and the process repeats.
        """
        before = sum(op.before for op in operations)
        after = sum(op.after for op in operations)

        def add_position(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn(POSITION, F.row_number().over(window) - 1)

        def apply_operations(df: DataFrame, window: WindowSpec) -> DataFrame:
            df = _apply_window_steps(df, window, operations)
            for op in operations:
                df = op.finish(df)
            return df.drop(POSITION)

        series_window = self.series_window
        short_df = apply_operations(
            add_position(self.whole, series_window), series_window
        )
        if self.cut is None:
            return replace(self, whole=short_df)

        position = F.col(POSITION)
        remaining = F.col(_REMAINING)
        is_pending = F.col(_OWNED)
        is_interior = (position >= before) & (remaining >= after)
        is_boundary = F.least(position, remaining) < before + after
        prepared = reduce(lambda acc, op: op.prepare(acc, after), operations, self)
        results = []
        level_df = prepared.cut.withColumn(_OWNED, F.lit(True))
        for grouping in self._groupings(2 * (before + after)):
            group_window = Window.partitionBy(*self.keys, _GROUP).orderBy(*self.order)
            df = add_position(level_df.withColumn(_GROUP, grouping), group_window)
            df = df.withColumn(
                _REMAINING,
                F.count("*").over(_unbounded_frame(group_window)) - position - 1,
            )
            flagged_df = df.withColumn(_OWNED, is_pending & is_interior).drop(
                _REMAINING
            )
            results.append(apply_operations(flagged_df, group_window).drop(_GROUP))
            level_df = (
                df.where(is_boundary)
                .withColumn(_OWNED, is_pending & ~is_interior)
                .drop(_REMAINING)
            )
        results.append(
            apply_operations(
                add_position(level_df.drop(_GROUP), series_window), series_window
            )
        )
        long_df = reduce(DataFrame.unionByName, results)
        return replace(self, whole=short_df, cut=long_df.where(_OWNED).drop(_OWNED))

    def preceding(self, **aggregates: RunningAggregate) -> Series:
        """Add running aggregates over all preceding rows of the series, excluding the current row.

        Each segment is aggregated to one row, a window over those rows computes each segment's
        prefix aggregate, and that prefix is merged with a window within the segment.
        """

        def build_window_cols(window: WindowSpec) -> dict[str, Column]:
            frame = _preceding_frame(window)
            return {
                name: agg.aggregate(agg.value).over(frame)
                for name, agg in aggregates.items()
            }

        def merge_with_prefix(get_prefix: Callable[[str], Column]) -> dict[str, Column]:
            return {
                name: agg.merge(get_prefix(name), F.col(name))
                for name, agg in aggregates.items()
            }

        short_df = self.whole.withColumns(build_window_cols(self.series_window))
        short_df = short_df.withColumns(merge_with_prefix(lambda _: F.lit(None)))
        if self.cut is None:
            return replace(self, whole=short_df)
        long_df = (
            self.cut.withColumns(build_window_cols(self.segment_window))
            .join(self.inherited(**aggregates), self.segment_keys)
            .withColumns(merge_with_prefix(lambda name: F.col(INHERITED)[name]))
            .drop(INHERITED)
        )
        return replace(self, whole=short_df, cut=long_df)

    def numbered(self, index_col: str, size_col: str) -> Series:
        """Add each row's zero-based index within its series, and the series' row count."""
        window = self.series_window
        short_df = self.whole.withColumns(
            {
                index_col: (F.row_number().over(window) - 1).cast("bigint"),
                size_col: F.count("*").over(_unbounded_frame(window)),
            }
        )
        if self.cut is None:
            return replace(self, whole=short_df)
        key_window = Window.partitionBy(*self.keys)
        offsets = self.cut.groupBy(*self.segment_keys).count()
        offsets = offsets.select(
            *self.segment_keys,
            (F.sum("count").over(key_window.orderBy(SEGMENT)) - F.col("count")).alias(
                index_col
            ),
            F.sum("count").over(key_window).alias(size_col),
        )
        long_df = (
            self.cut.withColumn(POSITION, F.row_number().over(self.segment_window) - 1)
            .join(offsets, self.segment_keys)
            .withColumn(index_col, F.col(index_col) + F.col(POSITION))
            .drop(POSITION)
        )
        return replace(self, whole=short_df, cut=long_df)

    def inherited(self, **aggregates: RunningAggregate) -> DataFrame:
        """Return each segment's aggregates over all preceding segments as the `INHERITED` struct."""
        partial_aggs = [
            agg.summary(self.order).alias(name) for name, agg in aggregates.items()
        ]
        frame = _preceding_frame(Window.partitionBy(*self.keys).orderBy(SEGMENT))
        prefix_aggs = [
            agg.aggregate(name).over(frame).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            self.cut.groupBy(*self.segment_keys)
            .agg(*partial_aggs)
            .select(*self.segment_keys, F.struct(*prefix_aggs).alias(INHERITED))
        )

    def _groupings(self, rows_per_group: int) -> list[Column]:
        return tree_reduce_groupings(
            self.extent, rows_per_group, get_max_segment_rows(self.whole.sparkSession)
        )
