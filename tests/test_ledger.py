"""Tests for ledgers and their metrics, using small inputs that can be verified by hand."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, make_input_df
from wickline import Sizing, Slippage, Strategy
from wickline.functions import costs
from wickline.functions.clock import MINUTE
from wickline.operators import exposure, ledger, limits, metrics
from wickline.operators.positions import drop_overlapping_trades

EXIT_PRICES = (10_023, 9_992, 10_005)


def make_trade(number, exit_price=1.0, pnl=0.0, leverage=None, held=None):
    entry_minute, exit_minute = held or (number, number + 1)
    return (
        number,
        1,
        entry_minute * MINUTE,
        exit_minute * MINUTE,
        10_000,
        exit_price,
        "tp",
        pnl,
        leverage,
    )


def make_trades(spark, **values):
    """Build a single run with one trade per value of the given `make_trade` keyword argument."""
    ((arg_name, arg_values),) = values.items()
    rows = [
        make_trade(trade_id, **{arg_name: value})
        for trade_id, value in enumerate(arg_values)
    ]
    return ledger.stored_trades(make_input_df(spark, "trade_log", rows), F.lit(True))


def apply_sizing(trades, sizing):
    sizing_columns = {name: F.lit(value) for name, value in vars(sizing).items()}
    return ledger.with_drawdown(
        ledger.with_capital(trades.with_columns(**sizing_columns), Strategy.fee)
    )


def test_computes_metrics_for_flat_fee_ledger(spark):
    net_return = costs.flat_fee_return(Strategy.fee)
    trades = make_trades(spark, exit_price=EXIT_PRICES).with_columns(pnl=net_return)
    actual = metrics.ledger_metrics(trades).drop("run_id").first()
    assert list(actual) == pytest.approx(
        [3, 1 / 3, 15 / 19, -0.0004 / 3, 0.99959763, -0.00189952]
    )


def test_capital_compounds_across_trades(spark):
    ledger_df = apply_sizing(make_trades(spark, exit_price=EXIT_PRICES), Sizing()).rows
    expected = [1004.49724, 999.676618, 998.776309]
    assert collect_column(ledger_df, "capital_after", "trade_id") == pytest.approx(
        expected
    )


def test_ledger_stops_when_capital_is_exhausted(spark):
    (row,) = apply_sizing(
        make_trades(spark, exit_price=EXIT_PRICES[1:]), Sizing(leverage=2000)
    ).rows.collect()
    assert row.net_return == pytest.approx(-3.19936)
    assert (row.pnl, row.capital_after, row.drawdown) == (-1, 0, None)


def test_slippage_worsens_entry_and_exit_fills(spark):
    repriced_df = ledger.repriced_ledger(
        make_trades(spark, exit_price=EXIT_PRICES), Slippage()
    )
    expected = [0.00109979, -0.00199990, -0.00070003]
    assert collect_column(repriced_df, "pnl", "trade_id") == pytest.approx(
        expected, abs=1e-8
    )


def test_loss_on_first_trade_does_not_count_as_drawdown(spark):
    actual = metrics.ledger_metrics(make_trades(spark, pnl=[-0.1])).first()
    assert (actual.final_equity, actual.max_drawdown) == (0.9, 0)


def test_profit_factor_is_infinite_without_losses(spark):
    actual = metrics.ledger_metrics(make_trades(spark, pnl=[0.01, 0.0])).first()
    assert (actual.win_rate, actual.profit_factor) == (0.5, math.inf)


def test_metrics_reuse_existing_equity_and_drawdown_columns(spark):
    trades = make_trades(spark, pnl=[0.1, 0.1]).with_columns(
        equity=F.expr("4d - trade_id")
    )
    derived = metrics.ledger_metrics(trades).first()
    precomputed = metrics.ledger_metrics(
        trades.with_columns(drawdown=F.lit(-0.5))
    ).first()
    assert (derived.final_equity, derived.max_drawdown, precomputed.max_drawdown) == (
        3,
        -0.25,
        -0.5,
    )


@pytest.mark.parametrize(
    ("leverages", "summary"),
    [
        ([10, 2.5, None, 10], (None, "mixed(2.5x,10x)")),
        ([2, None], (2, None)),
        ([None], (7, None)),
    ],
)
def test_leverage_is_reported_as_single_value_mixed_label_or_fallback(
    spark, leverages, summary
):
    run_df = spark.sql("SELECT 1L AS run_id")
    report_df = metrics.backtest_report(
        make_trades(spark, leverage=leverages), run_df, F.lit(7.0)
    )
    assert report_df.select("leverage_used", "leverage_label").first() == summary


def test_skipped_trade_does_not_block_later_trades(spark):
    executed_trades = drop_overlapping_trades(
        make_trades(spark, held=[(0, 2), (1, 9), (2, 3), (2, 4), (5, 6)])
    )
    assert collect_column(executed_trades.rows, "trade_id", "trade_id") == [0, 2, 4]


def test_adjacent_trades_do_not_overlap(spark):
    trades = make_trades(spark, held=[(0, 2), (2, 5), (3, 4), (8, 9)])
    actual = exposure.concurrent_trades(trades.rows).first()
    assert (actual.max_open, actual.overlapping_trades, actual.exposed_minutes) == (
        2,
        2,
        6,
    )


def test_break_even_fee_and_max_leverage_match_closed_forms(spark):
    fee_df = limits.find_break_even_fee(make_trades(spark, exit_price=[10_030]))
    leverage_df = limits.find_max_safe_leverage(
        make_trades(spark, exit_price=[10_000, 9_900]), 0, 0.2
    )
    assert fee_df.first().breakeven_fee == pytest.approx(0.0015, abs=1e-10)
    assert leverage_df.first().max_leverage == pytest.approx(20)
