"""Solvers for a ledger's break-even fee and maximum safe leverage.

In both, a trade multiplies equity by `base + slope * x`, and the equity path satisfies a constraint
for all x up to a limit. Short ledgers use vectorized bisection within their partition, thousands
per array operation. For long ledgers, each pass evaluates a grid of x values on every segment and
narrows the bracket around the limit.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import costs
from wickline.functions.kernels import Arrays
from wickline.operators.lookups import broadcast_if_small
from wickline.operators.segments import SEGMENT
from wickline.operators.series import Series
from wickline.operators.vectorized import build_output_schema, append_outputs
from wickline.sources.folders import checkpoint

MAX_FEE = 0.01
MAX_LEVERAGE = 100.0

# Replaces the log of a non-positive growth factor: finite, but too negative for gains to offset.
_RUIN_SENTINEL = -1e100

# Each pass over long ledgers evaluates 2^5 candidates, equivalent to five bisection steps.
_BITS_PER_PASS = 5

# Summary of a log-equity path: final value, maximum, minimum and maximum drawdown.
_PATH_COLUMNS = ("end", "top", "bottom", "fall")


@dataclass(frozen=True)
class _SearchSpec:
    """Search parameters. The `passes` predicate accepts paths as arrays or DataFrame columns."""

    base: Column
    slope: Column
    passes: Callable[[Arrays | DataFrame], np.ndarray | Column]
    highest: float
    tolerance: float

    @property
    def bits(self) -> int:
        return math.ceil(math.log2(self.highest / self.tolerance))


def find_break_even_fee(trades: Series) -> DataFrame:
    """Return the highest per-side fee at which each ledger breaks even, or 0 if there is none."""
    spec = _SearchSpec(
        base=1 + costs.gross_return(),
        slope=F.lit(-2.0),
        passes=lambda path: path["end"] >= 0,
        highest=MAX_FEE,
        tolerance=1e-11,
    )
    return _solve(trades, spec).withColumnRenamed("limit", "breakeven_fee")


def find_max_safe_leverage(
    trades: Series, fee: float, drawdown_limit: float
) -> DataFrame:
    """Return each ledger's highest leverage without a total loss or a drawdown beyond the limit."""
    log_drawdown_limit = (
        math.log1p(-drawdown_limit) if drawdown_limit < 1 else _RUIN_SENTINEL
    )
    spec = _SearchSpec(
        base=F.lit(1.0),
        slope=costs.notional_fee_return(fee),
        passes=lambda path: (path["fall"] >= log_drawdown_limit)
        & (path["bottom"] > _RUIN_SENTINEL / 2),
        highest=MAX_LEVERAGE,
        tolerance=1e-10,
    )
    return _solve(trades, spec).withColumnRenamed("limit", "max_leverage")


def _solve(trades: Series, spec: _SearchSpec) -> DataFrame:
    term = F.struct(*trades.order, spec.base.alias("base"), spec.slope.alias("slope"))

    def collect_terms(df: DataFrame, keys: list[str]) -> DataFrame:
        terms_df = df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(term)).alias("terms")
        )
        count = F.size("terms").cast("bigint").alias("total_trades")
        return terms_df.select(*keys, count, "terms.base", "terms.slope")

    unsegmented_limits = _bisect(collect_terms(trades.whole, list(trades.keys)), spec)
    if trades.cut is None:
        return unsegmented_limits
    segments = checkpoint(collect_terms(trades.cut, trades.segment_keys))
    return unsegmented_limits.unionByName(
        _search_segmented_ledgers(segments, list(trades.keys), spec)
    )


def _make_path_evaluator(batch: pa.RecordBatch) -> Callable[[np.ndarray], Arrays]:
    """Return a function that takes one x per batch row and summarizes each log-equity path."""
    lengths = batch["total_trades"].to_numpy()
    base, slope = (batch[name].flatten().to_numpy() for name in ("base", "slope"))
    row_idx = np.repeat(np.arange(len(batch)), lengths)
    groups = pd.Categorical.from_codes(row_idx, range(len(batch)))
    starts = np.cumsum(lengths) - lengths

    def evaluate_paths(x: np.ndarray) -> Arrays:
        factor = base + slope * x[row_idx]
        log_growth = np.log(
            factor, where=factor > 0, out=np.full(len(factor), _RUIN_SENTINEL)
        )
        log_equity = pd.Series(log_growth).groupby(groups, observed=False).cumsum()
        drawdown = (
            log_equity - log_equity.groupby(groups, observed=False).cummax()
        ).to_numpy()
        return {
            "end": log_equity.to_numpy()[starts + lengths - 1],
            "top": np.maximum.reduceat(log_equity.to_numpy(), starts),
            "bottom": np.minimum.reduceat(log_equity.to_numpy(), starts),
            "fall": np.minimum.reduceat(drawdown, starts),
        }

    return evaluate_paths


def _bisect(ledgers: DataFrame, spec: _SearchSpec) -> DataFrame:
    passthrough = ledgers.columns[:-2]
    is_feasible = spec.passes
    upper_bound = spec.highest
    iterations = spec.bits

    def bisect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evaluate_paths = _make_path_evaluator(batch)
            high = np.full(len(batch), upper_bound)
            low = np.where(is_feasible(evaluate_paths(high)), high, 0.0)
            for _ in range(iterations):
                mid = (low + high) / 2
                feasible = is_feasible(evaluate_paths(mid))
                low = np.where(feasible, mid, low)
                high = np.where(feasible, high, mid)
            yield append_outputs(batch.select(passthrough), {"limit": low})

    return ledgers.mapInArrow(
        bisect_batches, build_output_schema(ledgers, passthrough, {"limit": "double"})
    )


def _search_segmented_ledgers(
    segments: DataFrame, keys: list[str], spec: _SearchSpec
) -> DataFrame:
    trade_counts = segments.groupBy(*keys).agg(
        F.sum("total_trades").alias("total_trades")
    )
    limits = broadcast_if_small(trade_counts.select(*keys, F.lit(0.0).alias("limit")))
    bracket_width = spec.highest
    for _ in range(math.ceil(spec.bits / _BITS_PER_PASS)):
        offsets = np.linspace(0, bracket_width, 2**_BITS_PER_PASS + 1)[1:]
        paths = _merge_segment_paths(
            _segment_paths(segments.join(limits, keys), offsets), keys
        )
        max_feasible = F.max(
            F.when(spec.passes(paths), F.col("x")).otherwise(F.col("limit"))
        )
        limits = broadcast_if_small(
            paths.groupBy(*keys).agg(max_feasible.alias("limit"))
        )
        bracket_width = offsets[0]
    return trade_counts.join(limits, keys).withColumn(
        "limit", F.least("limit", F.lit(spec.highest))
    )


def _segment_paths(segments: DataFrame, offsets: np.ndarray) -> DataFrame:
    """Evaluate each segment's equity path at each offset above the current lower bound."""
    passthrough = [name for name in segments.columns if name not in ("base", "slope")]

    def evaluate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evaluate_paths = _make_path_evaluator(batch)
            for offset in offsets:
                x = batch["limit"].to_numpy() + offset
                yield append_outputs(
                    batch.select(passthrough), {"x": x, **evaluate_paths(x)}
                )

    output_types = dict.fromkeys(("x", *_PATH_COLUMNS), "double")
    return segments.mapInArrow(
        evaluate_candidates, build_output_schema(segments, passthrough, output_types)
    )


def _merge_segment_paths(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Merge per-segment path summaries into one summary per ledger and candidate x."""
    segment_window = Window.partitionBy(*keys, "x").orderBy(SEGMENT)
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        paths.withColumn("start", F.zeroifnull(F.sum("end").over(preceding_window)))
        .withColumn("peak", F.expr("max(start + top)").over(preceding_window))
        .groupBy(*keys, "limit", "x")
        .agg(
            F.sum("end").alias("end"),
            F.expr("min(start + bottom)").alias("bottom"),
            F.expr("min(least(fall, start + bottom - peak))").alias("fall"),
        )
    )
