"""Technical indicators, defined as rolling operations for `Series.rolling`.

Windows are row-based, ignore time gaps and include the current bar. A value is null until its
window is full. Indicators use Spark window functions, except for the exponential moving average
and the rolling median, for which window functions are too slow.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions import kernels
from wickline.operators.averages import seed_segments
from wickline.operators.series import POSITION, Rolling
from wickline.operators.vectorized import build_rolling_step
from wickline.settings import Strategy

VOLATILITY_LOOKBACK = max(kernels.ATR_BARS) + kernels.ATR_MEDIAN_BARS - 1

# Prices are discrete ticks, so means can tie. Values within this relative tolerance count as equal.
_TIE_TOLERANCE = 1e-9


def _rolling_aggregate(
    size: int, aggregate: Column, window: WindowSpec, input_start: int = 0
) -> Column:
    """Aggregate over `size` bars, or return null until that many exist from `input_start` on."""
    is_full = F.col(POSITION) >= input_start + size - 1
    return F.when(is_full, aggregate.over(window.rowsBetween(1 - size, 0)))


def log_returns(
    lags: Sequence[int] = kernels.RETURN_LAGS,
    window_sizes: Sequence[int] = kernels.RETURN_STD_BARS,
) -> Rolling:
    """Add log returns `log_ret_<k>` and the standard deviation `ret_std_<n>` of one-bar returns."""

    def step(df: DataFrame, window: WindowSpec) -> DataFrame:
        returns = {
            f"log_ret_{k}": F.log(F.col("close") / F.lag("close", k).over(window))
            for k in sorted({1, *lags})
        }
        stddev = F.stddev_samp("log_ret_1")
        stddevs = {
            f"ret_std_{n}": _rolling_aggregate(n, stddev, window, 1)
            for n in window_sizes
        }
        return df.withColumns(returns).withColumns(stddevs)

    return Rolling(step, before=max(1, *lags, *window_sizes))


def relative_strength(window_sizes: Sequence[int] = kernels.RSI_BARS) -> Rolling:
    """Add `gain`, `loss` and the simple-average `rsi_<n>`, which is null if the close is flat."""

    def step(df: DataFrame, window: WindowSpec) -> DataFrame:
        def compute_rsi(n: int) -> Column:
            gain, loss = (
                _rolling_aggregate(n, F.sum(name), window, 1)
                for name in ("gain", "loss")
            )
            return 100 * F.try_divide(gain, gain + loss)

        delta = F.col("close") - F.lag("close").over(window)
        changes = {
            "gain": F.when(delta <= 0, 0.0).otherwise(delta),
            "loss": F.when(delta >= 0, 0.0).otherwise(-delta),
        }
        return df.withColumns(changes).withColumns(
            {f"rsi_{n}": compute_rsi(n) for n in window_sizes}
        )

    return Rolling(step, before=max(window_sizes))


def volume_spikes(
    length: int = kernels.VOLUME_BARS, threshold: float = kernels.SPIKE_ZSCORE
) -> Rolling:
    """Add `vol_zscore`, which is null if volume is constant, and the `vol_spike` flag."""

    def step(df: DataFrame, window: WindowSpec) -> DataFrame:
        mean = _rolling_aggregate(length, F.avg("volume"), window)
        stddev = _rolling_aggregate(length, F.stddev_samp("volume"), window)
        scored_df = df.withColumn(
            "vol_zscore", F.try_divide(F.col("volume") - mean, stddev)
        )
        return scored_df.withColumn(
            "vol_spike", F.when(F.col("vol_zscore") > threshold, 1).otherwise(0)
        )

    return Rolling(step, before=length - 1)


def moving_averages() -> Rolling:
    """Add exponential moving averages `ema_<n>` of the close and its distances `ema<n>_dist`."""
    ema_columns = {
        f"ema_{span}": F.expr(f"close - ema{span}_dist") for span in kernels.EMA_SPANS
    }
    rolling_step = build_rolling_step(
        kernels.recursive_averages,
        inputs=["close"],
        outputs=dict.fromkeys(kernels.EMA_DECAYS, "double"),
        lookback=1,
        keep=["close"],
        carried=list(kernels.EMA_DECAYS),
        finish=lambda df: df.withColumns(ema_columns),
    )
    return replace(rolling_step, prepare=seed_segments)


def volatility(
    ratio: float = Strategy.volatility_ratio,
    measures: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> Rolling:
    """Add `atr_14`, its rolling median `atr_med`, and `high_volatility`.

    Volatility is high if `atr_14` exceeds `ratio` times the median by more than the tie tolerance.
    The flag is false during warm-up. Use `measures` to also output `true_range` and `atr_7`.
    """
    atr = F.col("atr_14")
    threshold = ratio * F.col("atr_med")
    is_high = atr - threshold > _TIE_TOLERANCE * F.greatest(
        F.abs(atr), F.abs(threshold)
    )
    return build_rolling_step(
        kernels.volatility,
        inputs=["high", "low", "close"],
        outputs=dict.fromkeys((*measures, "atr_14", "atr_med"), "double"),
        lookback=VOLATILITY_LOOKBACK,
        keep=keep,
        finish=lambda df: df.withColumn("high_volatility", is_high.eqNullSafe(True)),
    )
