"""Join scores to bars and derive trade entry signals."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.clock import HOUR, MINUTE, floor_time, period_index
from wickline.functions.decisions import is_confident, paper_signal, predicted_class
from wickline.functions.validity import (
    first_failed_check,
    is_positive,
    is_probability,
    is_valid_bar,
)
from wickline.operators.candles import bar_series, series_by_symbol
from wickline.operators.indicators import volatility
from wickline.operators.labels import first_touches, following_bars
from wickline.operators.lookups import collect_timestamp_literal
from wickline.operators.series import Rolling, Series
from wickline.schemas import BAR_KEY
from wickline.settings import Strategy

# An alert matches a bar only if it was logged less than this long after the bar opened.
ALERT_TOLERANCE = 5 * MINUTE


def _deduplicate_by_bar(df: DataFrame) -> DataFrame:
    """Deduplicate by bar key, using a shuffle that a subsequent join on that key can reuse."""
    return df.dropDuplicates(list(BAR_KEY))


def with_scores(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Add `prob` by inner-joining valid, deduplicated scores on symbol and timestamp."""
    valid_scores = scores.select(*BAR_KEY, "prob").where(is_probability(F.col("prob")))
    return df.join(_deduplicate_by_bar(valid_scores), list(BAR_KEY))


def entry_decisions(bars: Series, scores: DataFrame, strategy: Strategy) -> DataFrame:
    """Return each scored bar's price, volatility, predicted class, paper signal and entry flag."""
    regimes = bars.rolling(volatility(strategy.volatility_ratio, keep=["close"]))
    return with_scores(regimes.rows, scores).select(
        *BAR_KEY,
        "prob",
        F.col("close").alias("price"),
        F.col("atr_14").alias("atr"),
        "atr_med",
        predicted_class().alias("predicted"),
        paper_signal("prob", strategy.threshold).alias("signal"),
        (is_confident("prob", strategy.threshold) & F.col("high_volatility")).alias(
            "enter"
        ),
    )


def entries(
    bars: Series, scores: DataFrame, strategy: Strategy, look_ahead: Rolling
) -> Series:
    """Return high-volatility bars scored above the threshold, with `close`, `prob` and look-ahead."""
    confident_scores = scores.where(is_confident("prob", strategy.threshold))

    def filter_entries(df: DataFrame) -> DataFrame:
        volatile_bars = df.where("high_volatility").drop(
            "atr_14", "atr_med", "high_volatility"
        )
        return with_scores(volatile_bars, confident_scores)

    volatility_op = volatility(strategy.volatility_ratio, keep=["close"])
    return bars.rolling(look_ahead, volatility_op).transform(filter_entries).settle()


def bars_after_signals(
    candles: DataFrame, scores: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return one row per look-ahead bar for each bar scored above the threshold.

    Scores are joined before the window to avoid shuffling the arrays of look-ahead bars.
    """
    confident_scores = _deduplicate_by_bar(
        scores.where(is_confident("prob", strategy.threshold))
    )
    bars = series_by_symbol(candles).where(is_valid_bar())
    joined_bars = bars.transform(
        lambda df: df.join(confident_scores, list(BAR_KEY), "left")
    ).drop_repeats()
    signals = joined_bars.rolling(following_bars(strategy.max_hold)).rows.dropna(
        subset="prob"
    )
    exploded_df = signals.select(
        *BAR_KEY, "close", F.posexplode("following").alias("place", "bar")
    )
    return exploded_df.selectExpr(
        "symbol",
        "ts AS entry_time",
        "place + 1 AS step",
        "close AS entry_price",
        "bar.*",
    )


def scores_without_bar(scores: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the distinct scores that have no matching valid bar in the archive."""
    bar_keys = _deduplicate_by_bar(candles.where(is_valid_bar()).select(*BAR_KEY))
    return _deduplicate_by_bar(scores).join(bar_keys, list(BAR_KEY), "left_anti")


def untradable_scores(scores: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the distinct scores that cannot be traded, with the first failed check as `reason`.

    A single aggregation over the union of both tables deduplicates and matches their rows.
    """
    score_checks = scores.select(
        *BAR_KEY, is_probability(F.col("prob")).eqNullSafe(True).alias("proper")
    )
    candle_checks = candles.select(
        *BAR_KEY, is_valid_bar().eqNullSafe(True).alias("valid")
    )
    reason = first_failed_check(
        {
            "bad_prob": F.col("proper"),
            "no_candle": F.col("valid").isNotNull(),
            "bad_candle": F.col("valid"),
        }
    )
    return (
        score_checks.unionByName(candle_checks, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(F.max("proper").alias("proper"), F.max("valid").alias("valid"))
        .where("proper IS NOT NULL")
        .select(*BAR_KEY, reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def logged_alerts(signal_log: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct signal log lines with a probability above the threshold."""
    return signal_log.where(is_confident("probability", threshold)).dropDuplicates()


def hourly_signal_counts(lines: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count log lines and alerts, including duplicates, per symbol and UTC hour with a log line."""
    hour = floor_time("logged_at", HOUR).alias("hour_start")
    line_stats = lines.groupBy("symbol", hour).agg(
        F.count("*").alias("lines"), F.avg("probability").alias("mean_probability")
    )
    alert_stats = alerts.groupBy("symbol", hour).agg(
        F.count("*").alias("alerts"), F.max("logged_at").alias("last_alert_at")
    )
    return line_stats.join(alert_stats, ["symbol", "hour_start"], "left").fillna(
        {"alerts": 0}
    )


def alert_outcomes(
    alerts: DataFrame, candles: DataFrame, strategy: Strategy
) -> DataFrame:
    """As-of join each alert to the latest bar, adding that bar's label and the price drift.

    A bar is active until the next one opens or the tolerance expires. That interval overlaps at
    most two tolerance-sized time buckets, so the as-of join can run as an equi-join.
    """

    def add_expiry(df: DataFrame, window: WindowSpec) -> DataFrame:
        tolerance_end = F.unix_micros("ts") + ALERT_TOLERANCE
        expiry = F.least(F.unix_micros(F.lead("ts").over(window)), tolerance_end)
        return df.withColumn("last_moment", F.timestamp_micros(expiry - 1))

    cutoff_ts = F.timestamp_micros(F.unix_micros(F.min("logged_at")) - ALERT_TOLERANCE)
    recent_bars = bar_series(
        candles.where(F.col("ts") > collect_timestamp_literal(alerts, cutoff_ts))
    )
    periods = F.sequence(
        *(period_index(name, ALERT_TOLERANCE) for name in ("ts", "last_moment"))
    )
    bars = recent_bars.rolling(
        first_touches(strategy), Rolling(add_expiry, after=1)
    ).rows.select(
        F.col("symbol").alias("bar_symbol"),
        F.explode(periods).alias("period"),
        F.col("ts").alias("bar_ts"),
        "last_moment",
        "close",
        "label",
    )
    is_active_bar = F.expr(
        "symbol = bar_symbol AND logged_at BETWEEN bar_ts AND last_moment"
    )
    same_period = period_index("logged_at", ALERT_TOLERANCE) == F.col("period")
    drift = F.when(is_positive(F.col("price")), F.expr("close / price - 1"))
    return alerts.join(bars, same_period & is_active_bar, "left").select(
        *alerts.columns, "bar_ts", "close", "label", drift.alias("price_drift")
    )
