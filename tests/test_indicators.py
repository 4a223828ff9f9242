"""Tests for indicators and features, using small inputs that can be verified by hand."""

import pytest

from tests.market import (
    START,
    append_table_file,
    minute_timestamps,
    random_walk_candles,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    make_input_df,
    run_reference_sql,
)
from wickline.functions.clock import DAY
from wickline.operators import features, indicators
from wickline.operators.candles import bar_series, latest_bars
from wickline.plans.features import ema_recursive, feature_matrix
from wickline.plans.labels import training_set
from wickline.schemas import BAR_KEY, FEATURES
from wickline.sources.tables import read_table


def make_bar_series(spark, closes, volumes=None):
    values = zip(minute_timestamps(len(closes)), closes, volumes or closes, strict=True)
    rows = [
        ("X", ts, close, close, close, close, volume) for ts, close, volume in values
    ]
    return bar_series(make_input_df(spark, "candles", rows))


@pytest.mark.parametrize(
    ("closes", "strength"),
    [
        ([10, 11, 13, 12, 14, 13], 500 / 7),
        ([1, 2, 3, 4, 5, 6], 100),
        ([6, 5, 4, 3, 2, 1], 0),
        ([2, 2, 2, 2, 2, 2], None),
    ],
)
def test_rsi_starts_on_sixth_bar(spark, closes, strength):
    result_df = (
        make_bar_series(spark, closes).rolling(indicators.relative_strength([5])).rows
    )
    assert collect_column(result_df, "rsi_5", "ts") == pytest.approx(
        [None] * 5 + [strength]
    )


@pytest.mark.parametrize(
    ("last", "zscore", "spike"), [(30, 4.248529, 1), (10, None, 0)]
)
def test_volume_spike_requires_twenty_bars_with_nonzero_variance(
    spark, last, zscore, spike
):
    result_df = (
        make_bar_series(spark, [1] * 20, [10] * 19 + [last])
        .rolling(indicators.volume_spikes())
        .rows
    )
    assert collect_column(result_df, "vol_zscore", "ts") == pytest.approx(
        [None] * 19 + [zscore]
    )
    assert collect_column(result_df, "vol_spike", "ts") == [0] * 19 + [spike]


def test_true_range_includes_gap_from_previous_close(spark):
    rows = [("X", 0, 10, 11, 9, 10, 1), ("X", 1, 14, 15, 14, 14, 1)]
    volatility_step = indicators.volatility(measures=["true_range"])
    result_df = (
        bar_series(make_input_df(spark, "candles", rows)).rolling(volatility_step).rows
    )
    assert collect_column(result_df, "true_range", "ts") == [2, 5]


@pytest.mark.parametrize(("wide", "is_high"), [(0.6, False), (0.61, True)])
def test_high_volatility_threshold_is_exclusive(spark, wide, is_high):
    ranges = [0.5] * 99 + [wide] * 14
    rows = [
        ("X", ts, 100, 100 + bar_range, 100, 100, 1)
        for ts, bar_range in enumerate(ranges)
    ]
    result_df = (
        bar_series(make_input_df(spark, "candles", rows))
        .rolling(indicators.volatility())
        .rows
    )
    assert collect_column(result_df, "high_volatility", "ts") == [False] * 112 + [
        is_high
    ]


def test_features_start_on_twentieth_bar(spark):
    bars = bar_series(
        make_input_df(spark, "candles", random_walk_candles("X", minute_timestamps(25)))
    )
    assert bars.rolling(features.with_complete_features()).rows.count() == 6


def test_latest_row_falls_back_when_last_closes_are_flat(spark):
    rows = random_walk_candles("X", minute_timestamps(30))
    rows[24:] = [(*row[:5], 20_000.0, row[6]) for row in rows[24:]]
    latest_df = features.latest_feature_rows(
        latest_bars(make_input_df(spark, "candles", rows), 200)
    )
    assert [row.bars_behind for row in latest_df.collect()] == [1]


def test_window_indicators_match_kernel_features(spark, awkward_dir):
    bars = bar_series(read_table(spark, awkward_dir, "candles"))
    window_df = bars.rolling(
        indicators.log_returns(),
        indicators.relative_strength(),
        indicators.volume_spikes(),
        features.filter_complete_bars(),
    ).rows
    common_columns = [
        *BAR_KEY,
        *(name for name in FEATURES if name in window_df.columns),
    ]
    kernel_df = bars.rolling(features.with_complete_features()).rows
    assert len(common_columns) == 12
    assert_same_rows(window_df.select(common_columns), kernel_df.select(common_columns))


@pytest.mark.parametrize("job", [ema_recursive, feature_matrix, training_set])
def test_ema_propagates_price_outlier_across_batches_and_segments(
    cramped_spark, tmp_path, job
):
    sparse_timestamps = [START + day * DAY for day in range(2, 100)]
    rows = random_walk_candles(
        "long", minute_timestamps(1100) + sparse_timestamps
    ) + random_walk_candles("short", minute_timestamps(140))
    for index in (30, 1230):
        rows[index] = (*rows[index][:5], 1e18, rows[index][6])
    input_dir = append_table_file(tmp_path, "candles", rows)
    ema_columns = [*BAR_KEY, "ema9_dist", "ema21_dist"]
    expected = run_reference_sql(job.__name__, input_dir).select(ema_columns)
    assert_same_rows(job(cramped_spark, input_dir).select(ema_columns), expected)
