"""Jobs that compute indicators and the classifier's features."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.kernels import SERVING_BARS
from wickline.operators import features, indicators
from wickline.operators.candles import latest_bars
from wickline.operators.polls import deduplicated_poll_features
from wickline.plans.stages import (
    read_archive_bars,
    snapshot_archive_provenance,
    store_features,
)
from wickline.schemas import BAR_KEY, BAR_VALUES, PRICES
from wickline.settings import Strategy
from wickline.sources.tables import read_table
from wickline.sources.workspace import Workspace


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the 16 training features, excluding bars with any missing feature."""
    provenance = snapshot_archive_provenance(spark, data_dir)
    feature_series = read_archive_bars(spark, data_dir).rolling(
        features.with_complete_features()
    )
    return store_features(Workspace(spark, output_dir), feature_series.rows, provenance)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every bar's features using the same 200-bar lookback as live scoring."""
    return (
        read_archive_bars(spark, data_dir)
        .rolling(features.with_complete_features(serving=True))
        .rows
    )


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every bar's log returns and their rolling standard deviations."""
    return (
        read_archive_bars(spark, data_dir)
        .rolling(indicators.log_returns())
        .rows.drop(*BAR_VALUES)
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every bar's gain, loss and RSI over 5, 9 and 14 bars."""
    rsi_series = read_archive_bars(spark, data_dir).rolling(
        indicators.relative_strength()
    )
    return rsi_series.rows.drop(*BAR_VALUES)


def ema_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-history EMAs of the close price and its distance from each EMA."""
    ema_series = read_archive_bars(spark, data_dir).rolling(
        indicators.moving_averages()
    )
    return ema_series.rows.select(
        *BAR_KEY, "ema_9", "ema_21", "ema9_dist", "ema21_dist"
    )


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every bar's volume z-score over a 20-bar rolling window and flag spikes."""
    return (
        read_archive_bars(spark, data_dir)
        .rolling(indicators.volume_spikes())
        .rows.drop(*PRICES)
    )


def volatility_regime(
    spark: SparkSession, data_dir: str, ratio: float = Strategy.volatility_ratio
) -> DataFrame:
    """Compute true range with its rolling means and median, and flag bars eligible for entry."""
    regime = indicators.volatility(ratio, measures=["true_range", "atr_7"])
    return read_archive_bars(spark, data_dir).rolling(regime).rows


def latest_complete_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest complete feature row within its last 200 bars."""
    recent_bars = latest_bars(read_table(spark, data_dir, "candles"), SERVING_BARS)
    return features.latest_feature_rows(recent_bars).drop("price")


def latest_row_if_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of each symbol's latest bar if complete, with no fallback to stale rows."""
    return (
        latest_complete_row(spark, data_dir)
        .where("bars_behind = 0")
        .drop("bars_behind")
    )


def poll_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the latest bar of each recorded poll, keeping only complete rows."""
    return deduplicated_poll_features(read_table(spark, data_dir, "candle_polls")).drop(
        "price"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature quantiles per symbol to identify symbols too dissimilar to pool."""
    feature_series = read_archive_bars(spark, data_dir).rolling(
        features.with_complete_features()
    )
    return features.feature_quantiles(feature_series.rows)
