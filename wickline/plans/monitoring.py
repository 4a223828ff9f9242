"""Jobs that audit live data and reconcile it with the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import feed, polls, signals
from wickline.operators.candles import bar_series
from wickline.operators.features import with_complete_features
from wickline.operators.lookups import broadcast_if_small
from wickline.settings import Strategy
from wickline.sources.folders import checkpoint
from wickline.sources.tables import read_table


def poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed polls and incomplete, duplicate and missing bars per symbol."""
    return polls.poll_health(read_table(spark, data_dir, "candle_polls"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bars that differ between the live feed and the archive."""
    messages, archive = (
        read_table(spark, data_dir, name) for name in ("candle_feed", "candles")
    )
    return feed.find_feed_mismatches(messages, archive)


def live_signal_outcomes(
    spark: SparkSession, data_dir: str, strategy: Strategy = Strategy()
) -> DataFrame:
    """Match each logged alert to its archived bar by time and return the simulated trade outcome."""
    signal_log = read_table(spark, data_dir, "logged_signals")
    alerts = signals.logged_alerts(signal_log, strategy.threshold)
    return signals.alert_outcomes(
        alerts, read_table(spark, data_dir, "candles"), strategy
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew between features computed from polls and training features for the same bars."""
    serving_features = checkpoint(
        polls.deduplicated_poll_features(read_table(spark, data_dir, "candle_polls"))
    )
    last_polled = broadcast_if_small(
        serving_features.groupBy("symbol").agg(F.max("ts").alias("last_polled"))
    )
    archive = read_table(spark, data_dir, "candles").join(last_polled, "symbol")
    history = bar_series(archive.where("ts <= last_polled").drop("last_polled"))
    return polls.training_serving_skew(
        serving_features, history.rolling(with_complete_features()).rows
    )
