"""Tests for the array kernels against per-bar reference calculations."""

import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.market import minute_timestamps, random_walk_candles
from wickline.functions import kernels
from wickline.schemas import BAR_VALUES, FEATURES

prices_in_cents = st.lists(st.integers(1, 10_000_000), min_size=1, max_size=60)


def make_bar_arrays(symbol: str, count: int) -> kernels.Arrays:
    values = np.array(
        [row[2:] for row in random_walk_candles(symbol, minute_timestamps(count))]
    ).T
    return dict(zip(BAR_VALUES, values, strict=True))


def compute_features(closes, volumes=None) -> kernels.Arrays:
    bars = dict.fromkeys(BAR_VALUES, np.array(closes, dtype=float))
    bars["volume"] = np.array(volumes or closes, dtype=float)
    return kernels.features(bars, np.arange(len(closes)), serving=False)


@pytest.mark.parametrize("span", kernels.EMA_SPANS)
def test_recursive_ema_matches_recurrence_long_after_price_outlier(span):
    close = make_bar_arrays("long", 2048)["close"]
    close[100] = 1e18
    ema, expected = close[0], []
    for price in close:
        ema += (price - ema) * 2 / (span + 1)
        expected.append(price - ema)
    actual = kernels.recursive_averages({"close": close}, np.arange(len(close)))
    assert actual[f"ema{span}_dist"] == pytest.approx(expected, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("span", kernels.EMA_SPANS)
def test_weighted_average_is_limited_to_serving_lookback(span):
    close = make_bar_arrays("served", 260)["close"]
    expected = []
    for end in range(1, len(close) + 1):
        window = close[:end][::-1][:200]
        weights = (1 - 2 / (span + 1)) ** np.arange(len(window))
        expected.append(window[0] - np.average(window, weights=weights))
    actual = kernels.weighted_averages({"close": close}, np.arange(len(close)))
    assert actual[f"ema{span}_dist"] == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("serving", [False, True])
def test_concatenated_series_are_computed_independently(serving):
    first = make_bar_arrays("first", 300)
    second = make_bar_arrays("second", 150)
    concatenated = {
        name: np.concatenate([first[name], second[name]]) for name in BAR_VALUES
    }
    positions = np.concatenate([np.arange(300), np.arange(150)])
    combined_result = kernels.features(
        concatenated, positions, serving
    ) | kernels.volatility(concatenated, positions)
    second_positions = positions[300:]
    isolated_result = kernels.features(
        second, second_positions, serving
    ) | kernels.volatility(second, second_positions)
    for name, values in isolated_result.items():
        np.testing.assert_array_equal(combined_result[name][300:], values, err_msg=name)


@settings(deadline=None)
@given(prices_in_cents, prices_in_cents)
def test_features_have_no_lookahead_bias(earlier, later):
    prefix_features = compute_features(earlier)
    full_features = compute_features(earlier + later)
    for name in FEATURES:
        np.testing.assert_array_equal(
            full_features[name][: len(earlier)], prefix_features[name], err_msg=name
        )


@settings(deadline=None)
@given(prices_in_cents)
def test_rsi_stays_in_range(closes):
    rsi = compute_features([close / 100 for close in closes])["rsi_5"]
    assert not ((rsi < 0) | (rsi > 100)).any()


def test_zscore_is_numerically_stable_for_small_changes_in_large_volumes():
    volumes = [1e12 + i % 3 for i in range(20)]
    expected = (volumes[-1] - 1e12 - 0.95) / statistics.stdev(volumes)
    actual = compute_features(range(1, 21), volumes)
    assert actual["vol_zscore"][-1] == pytest.approx(expected, rel=1e-12)


def test_rsi_and_zscore_are_nan_for_constant_windows():
    actual = compute_features([0.1] * 25)
    assert np.isnan([actual["rsi_5"], actual["vol_zscore"]]).all()
    assert actual["ret_std_15"][-1] == 0
    assert not actual["vol_spike"].any()
