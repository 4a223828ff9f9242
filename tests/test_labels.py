"""Tests for labels, exits and splits, using small inputs that can be verified by hand."""

import pytest
from pyspark.errors import PySparkException

from tests.market import minute_timestamps, random_walk_candles
from tests.support import collect_column, make_input_df
from wickline import Strategy
from wickline.functions.clock import DAY
from wickline.operators import labels, splits
from wickline.operators.candles import bar_series

NO_TOUCH_BAR = (10_010, 9_995)

# Each case: (high, low) bars after a close of 10,000, then (label, result, exit price, bars held).
OUTCOMES = {
    "rise": ([NO_TOUCH_BAR, (10_030, 10_000)], (1, "tp", 10_023, 2)),
    "fall before rise": ([(10_000, 9_980), (10_030, 10_000)], (0, "sl", 9_992, 1)),
    "both in one bar": ([(10_030, 9_980)], (1, "tp", 10_023, 1)),
    "rise too late": (
        [NO_TOUCH_BAR] * 5 + [(10_030, 10_000)],
        (-1, "timeout", 10_005, 5),
    ),
    "data ends": ([NO_TOUCH_BAR] * 2, (-1, "timeout", 10_005, 2)),
}


def make_entry_and_future_bars(
    symbol: str, close: float, high_low_pairs: list[tuple]
) -> list[tuple]:
    future_bars = [
        (symbol, n * DAY, 1, *bar, 10_005, 1)
        for n, bar in enumerate(high_low_pairs, start=1)
    ]
    return [(symbol, 0, 1, 1e9, 1, close, 1), *future_bars]


def test_first_touch_determines_label_and_exit(spark):
    cases = {name: high_low_pairs for name, (high_low_pairs, _) in OUTCOMES.items()} | {
        "no later bar": []
    }
    rows = [
        row
        for name, high_low_pairs in cases.items()
        for row in make_entry_and_future_bars(name, 10_000, high_low_pairs)
    ]
    bars = bar_series(make_input_df(spark, "candles", rows))
    result_df = bars.rolling(
        labels.first_touches(Strategy()), labels.trade_exits(Strategy())
    ).rows
    outcome_expr = "struct(label, result, round(exit_price, 6), bars_held)"
    entries_df = result_df.where("unix_micros(ts) = 0").selectExpr(
        "symbol", outcome_expr
    )
    assert dict(entries_df.collect()) == {
        name: outcome for name, (_, outcome) in OUTCOMES.items()
    }


def test_barriers_are_inclusive(spark):
    rows = make_entry_and_future_bars(
        "high", 100, [(125, 100)]
    ) + make_entry_and_future_bars("low", 100, [(100, 75)])
    first_touch_step = labels.first_touches(
        Strategy(take_profit=0.25, stop_loss=0.25, max_hold=1)
    )
    result_df = (
        bar_series(make_input_df(spark, "candles", rows)).rolling(first_touch_step).rows
    )
    assert collect_column(result_df, "label", "symbol", "ts") == [1, -1, 0, -1]


def test_unmatched_feature_row_raises_despite_downstream_filter(spark):
    candles_df = make_input_df(
        spark, "candles", random_walk_candles("X", minute_timestamps(3))
    )
    labels_df = candles_df.limit(2).selectExpr("symbol", "ts", "1 AS label")
    with pytest.raises(PySparkException, match="No bar for the feature row of X"):
        labels.attach_labels(candles_df, labels_df).where("label != -1").collect()


def test_split_sizes_are_floored_in_double_precision(spark):
    expected_sizes = {100: [70, 15, 15], 90: [62, 14, 14], 1: [0, 0, 1]}
    rows = [
        row
        for count in expected_sizes
        for row in random_walk_candles(str(count), minute_timestamps(count))
    ]
    split_df = splits.with_split(bar_series(make_input_df(spark, "candles", rows))).rows
    counts_df = (
        split_df.groupBy("symbol").pivot("split", list(splits.SPLITS)).count().fillna(0)
    )
    assert {
        int(symbol): actual_sizes for symbol, *actual_sizes in counts_df.collect()
    } == expected_sizes
