"""Compute the classifier's 16 features for full histories and for the latest bars."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions import kernels
from wickline.operators.averages import seed_segments
from wickline.operators.candles import bar_series
from wickline.operators.series import POSITION, Rolling, Series
from wickline.operators.summaries import aggregate_summary_rows
from wickline.operators.vectorized import build_rolling_step
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_VALUES,
    FEATURE_TYPES,
    FEATURES,
    TABLE_SCHEMAS,
)

TAIL_COLUMNS = {
    **TABLE_SCHEMAS["candles"],
    **dict.fromkeys(kernels.EMA_DECAYS, "double"),
}

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A KLL sketch of this size has a normalized rank error below 0.15% at 99% confidence.
_SKETCH_SIZE = 2000


def is_complete() -> Column:
    """Return a predicate that is true when all features are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def with_features(serving: bool = False, keep: Sequence[str] = ()) -> Rolling:
    """Add the 16 features to every bar, null where they are undefined.

    Training features use recursive EMAs over the full history. Serving features use weighted
    means over the 200 bars that live scoring fetches.
    """
    kernel = partial(kernels.features, serving=serving)
    if serving:
        return build_rolling_step(
            kernel, BAR_VALUES, FEATURE_TYPES, kernels.SERVING_BARS - 1, keep
        )
    rolling_step = build_rolling_step(
        kernel,
        BAR_VALUES,
        FEATURE_TYPES,
        kernels.FEATURE_LOOKBACK,
        keep,
        list(kernels.EMA_DECAYS),
    )
    return replace(rolling_step, prepare=seed_segments)


def with_complete_features(serving: bool = False, keep: Sequence[str] = ()) -> Rolling:
    """Add the 16 features and drop bars where any of them is null."""
    return replace(
        with_features(serving, keep), finish=lambda df: df.where(is_complete())
    )


def filter_complete_bars() -> Rolling:
    """Keep the same bars as `with_complete_features`, without computing the features.

    After the warm-up, a feature is undefined only where the close is constant over the shortest
    RSI window, or the volume is constant over the z-score window.
    """
    lookbacks = {"close": min(kernels.RSI_BARS), "volume": kernels.VOLUME_BARS - 1}
    warm_up = max(lookbacks.values())

    def flag_complete_bars(df: DataFrame, window: WindowSpec) -> DataFrame:
        position = F.col(POSITION)
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        change_positions = {}
        is_defined = position >= warm_up
        for name, lookback in lookbacks.items():
            change_positions[f"{name}_moved"] = F.when(
                F.col(name) != F.lag(name).over(window), position
            )
            is_defined &= (
                position - F.max(f"{name}_moved").over(cumulative_window) < lookback
            )
        return (
            df.withColumns(change_positions)
            .withColumn("defined", is_defined)
            .drop(*change_positions)
        )

    return Rolling(
        flag_complete_bars,
        before=warm_up,
        finish=lambda df: df.where("defined").drop("defined"),
    )


def latest_feature_rows(recent_bars: Series) -> DataFrame:
    """Return each symbol's latest complete row of serving features, given `latest_bars` output.

    `bars_behind` counts the newer bars whose features are incomplete, and `price` is the close.
    """
    complete_bars = recent_bars.rolling(
        with_complete_features(serving=True, keep=["close"])
    )
    latest_df = complete_bars.aggregate(
        F.max(F.struct("ts", "recency", "close", *FEATURES)).alias("row")
    )
    return latest_df.selectExpr(
        "symbol",
        "row.ts",
        "row.recency - 1 AS bars_behind",
        "row.close AS price",
        *(f"row.{name}" for name in FEATURES),
    )


def compute_incremental_features(new_bars: DataFrame, tails: DataFrame) -> DataFrame:
    """Compute training features for newly appended bars, keeping those with null features.

    `tails` has the `TAIL_COLUMNS` of each symbol's last `FEATURE_LOOKBACK` bars before `new_bars`,
    which is all the history required. Pass stored or checkpointed tables.
    """
    history_df = tails.select(*TAIL_COLUMNS, F.lit(False).alias("is_later"))
    new_df = new_bars.select(*BAR_COLUMNS, F.lit(True).alias("is_later"))
    bars = bar_series(new_df.unionByName(history_df, allowMissingColumns=True))
    return (
        bars.rolling(with_features(keep=BAR_VALUES))
        .rows.where("is_later")
        .drop("is_later")
    )


def feature_quantiles(features: DataFrame) -> DataFrame:
    """Estimate quantiles of each continuous feature per symbol using KLL sketches."""
    probabilities = F.lit(list(QUANTILES.values()))

    def estimate_quantiles(name: str) -> Column:
        sketch = F.kll_sketch_agg_double(name, _SKETCH_SIZE)
        values = F.kll_sketch_get_quantile_double(sketch, probabilities)
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("row_count"),
            values.alias("estimates"),
        )

    feature_summaries = [
        estimate_quantiles(name)
        for name, dtype in FEATURE_TYPES.items()
        if dtype == "double"
    ]
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    summary_df = aggregate_summary_rows(features, feature_summaries, "symbol")
    return summary_df.select("symbol", "feature", "row_count", *quantile_cols)
