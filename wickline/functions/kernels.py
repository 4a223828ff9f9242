"""NumPy kernels for indicators that Spark window functions lack: EMAs and a rolling median.

A kernel takes multiple ordered series of bars, concatenated into a dict of equal-length arrays.
`position` is each bar's index within its series and stops windows from crossing series boundaries.
Undefined values are NaN. Except for the recursive averages, a value depends only on the bars in
its own window, so results are bit-identical however Spark partitions or batches the rows.

The archive, recorded polls and the live feed all compute their features with `features` below, to
avoid training-serving skew.
"""

import numpy as np
import pandas as pd

Arrays = dict[str, np.ndarray]

# Window lengths of the indicators, in bars.
RETURN_LAGS = (1, 3, 5)
RETURN_STD_BARS = (5, 15)
RSI_BARS = (5, 9, 14)
EMA_SPANS = (9, 21)
ATR_BARS = (7, 14)
ATR_MEDIAN_BARS = 100
VOLUME_BARS = 20
SERVING_BARS = 200

SPIKE_ZSCORE = 2

# Per-bar decay factor for each EMA distance column.
EMA_DECAYS = {f"ema{span}_dist": 1 - 2 / (span + 1) for span in EMA_SPANS}

# Number of preceding bars the training features need, given the EMA distances of the latest one.
FEATURE_LOOKBACK = VOLUME_BARS - 1


def _lag(
    values: np.ndarray, position: np.ndarray, bars: int, fill=np.nan
) -> np.ndarray:
    """Lag the values by `bars` rows within each series."""
    return np.where(position >= bars, np.roll(values, bars), fill)


def _rolling_sum(
    values: np.ndarray, position: np.ndarray, bars: int, decay=1.0, fill=np.nan
) -> np.ndarray:
    """Sum `decay ** i` times the value at lag i, for i in `range(bars)`.

    Builds partial sums over 1, 2, 4, ... bars by doubling, in O(log(bars)) array operations.
    """
    total, bars_summed = np.zeros(len(values)), 0
    block_sum, block_size = values, 1
    while True:
        if bars & block_size:
            total += decay**bars_summed * _lag(block_sum, position, bars_summed, fill)
            bars_summed += block_size
        if bars_summed == bars:
            return total
        block_sum = block_sum + decay**block_size * _lag(
            block_sum, position, block_size, fill
        )
        block_size *= 2


def _rolling_deviation_and_std(
    values: np.ndarray, position: np.ndarray, bars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deviation from the rolling mean and the rolling sample standard deviation.

    Centring on the latest value avoids cancellation error and gives exactly 0 for a flat window.
    """
    total = np.zeros(len(values))
    sum_squares = np.zeros(len(values))
    for lag in range(1, bars):
        diff = values - np.roll(values, lag)
        total += diff
        sum_squares += diff * diff
    total[position < bars - 1] = np.nan
    return total / bars, np.sqrt((sum_squares - total * total / bars) / (bars - 1))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator)


def recursive_averages(bars: Arrays, position: np.ndarray) -> Arrays:
    """Compute the close minus each recursive EMA, seeded with the series' first close.

    If a bar has precomputed values in the EMA distance columns, the recursion resumes from them.
    This lets the averages span the full history when it is processed incrementally.
    """
    row_index = np.arange(len(position))
    distances = {}
    price_change = bars["close"] - np.roll(bars["close"], 1)
    for name, decay in EMA_DECAYS.items():
        seeds = bars.get(name, np.full(len(row_index), np.nan))
        is_start = (position == 0) | ~np.isnan(seeds)
        since_start = row_index - np.maximum.accumulate(
            np.where(is_start, row_index, 0)
        )
        increments = np.where(is_start, np.nan_to_num(seeds), decay * price_change)
        window_size = 1 << int(since_start.max(initial=0)).bit_length()
        distances[name] = _rolling_sum(
            increments, since_start, window_size, decay, fill=0.0
        )
    return distances


def weighted_averages(bars: Arrays, position: np.ndarray) -> Arrays:
    """Compute the close minus each exponentially weighted mean over the serving lookback."""
    close, distances = bars["close"], {}
    for name, decay in EMA_DECAYS.items():
        weight_sums = np.cumsum(decay ** np.arange(SERVING_BARS)).take(
            position, mode="clip"
        )
        total = _rolling_sum(close, position, SERVING_BARS, decay, fill=0.0)
        distances[name] = close - total / weight_sums
    return distances


def _true_range_features(bars: Arrays, position: np.ndarray) -> Arrays:
    high = bars["high"]
    low = bars["low"]
    prev_close = _lag(bars["close"], position, 1)
    true_range = np.fmax(
        high - low, np.fmax(np.abs(high - prev_close), np.abs(low - prev_close))
    )
    atrs = {f"atr_{n}": _rolling_sum(true_range, position, n) / n for n in ATR_BARS}
    return {"true_range": true_range, **atrs}


def volatility(bars: Arrays, position: np.ndarray) -> Arrays:
    """Compute the true range, its averages (ATR) and the exact rolling median of the slower ATR."""
    ranges = _true_range_features(bars, position)
    # Each series starts with NaN ATRs, so any window that crosses a series boundary yields NaN.
    median = pd.Series(ranges["atr_14"]).rolling(ATR_MEDIAN_BARS).median()
    return {**ranges, "atr_med": median.to_numpy()}


def features(bars: Arrays, position: np.ndarray, serving: bool) -> Arrays:
    """Compute the model features. Serving differs from training only in the moving averages."""
    close = bars["close"]
    ema_kernel = weighted_averages if serving else recursive_averages
    columns = {
        "candle_body": close - bars["open"],
        "candle_range": bars["high"] - bars["low"],
        **{
            f"log_ret_{k}": np.log(close / _lag(close, position, k))
            for k in RETURN_LAGS
        },
        **ema_kernel(bars, position),
        **_true_range_features(bars, position),
    }
    price_change = close - _lag(close, position, 1)
    for n in RSI_BARS:
        gains = _rolling_sum(np.maximum(price_change, 0), position, n)
        columns[f"rsi_{n}"] = 100 * _safe_divide(
            gains, _rolling_sum(np.abs(price_change), position, n)
        )
    for n in RETURN_STD_BARS:
        _, columns[f"ret_std_{n}"] = _rolling_deviation_and_std(
            columns["log_ret_1"], position, n
        )
    zscore = _safe_divide(
        *_rolling_deviation_and_std(bars["volume"], position, VOLUME_BARS)
    )
    return {
        **columns,
        "vol_zscore": zscore,
        "vol_spike": (zscore > SPIKE_ZSCORE).astype(np.int32),
    }
